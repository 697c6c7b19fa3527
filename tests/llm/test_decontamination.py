import hashlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortline.llm import queries
from cohortline.llm.decontamination import (
    SearchConfig,
    find_overlaps,
    longest_matches,
    remove_contaminated,
)
from cohortline.llm.suffix_array import sort_suffixes
from tests.helpers import make_df, physical_plan, collect_sorted
from tests.llm import corpora
from tests.llm.corpora import (
    BENCHMARK_SCHEMA,
    DOCUMENTS_SCHEMA,
    collect_by_id,
    make_documents_df,
    generate_text,
    words_of,
)


def maximal_matches(text, items, min_words):
    doc_words, matches = words_of(text), []
    for item_id, item_words in (
        (str(item_id), words_of(item_text)) for item_id, item_text in items
    ):
        for doc_start in range(len(doc_words)):
            for item_start in range(len(item_words)):
                length = 0
                while doc_start + length < len(doc_words) and item_words[
                    item_start + length : item_start + length + 1
                ] == [doc_words[doc_start + length]]:
                    length += 1
                if length >= min(min_words, len(item_words)) and (
                    not doc_start
                    or not item_start
                    or doc_words[doc_start - 1] != item_words[item_start - 1]
                ):
                    matches.append((doc_start, length, item_id, item_start))
    return sorted(matches)


@settings(deadline=None)
@given(st.lists(st.integers(0, 3)) | st.lists(st.just(1)))
def test_suffixes_are_sorted_up_to_next_separator(ids):
    ids = [*ids, 0]
    suffix_array = sort_suffixes(np.array(ids)).tolist()
    suffixes = [ids[start : ids.index(0, start)] for start in suffix_array]
    assert sorted(suffix_array) == list(range(len(ids))) and suffixes == sorted(
        suffixes
    )


@pytest.mark.parametrize(
    "search", [SearchConfig(4), SearchConfig(4, shard_bytes=50, block_bytes=150)]
)
def test_matches_equal_brute_force_regardless_of_sharding(spark, search):
    texts = [
        *(generate_text(seed, seed * 3, vocabulary=3) for seed in range(25)),
        "a " * 40,
        *corpora.EDGE_CASE_TEXTS,
    ]
    edge_case_items = [(20, None), (21, "?"), (22, "X"), (23, "ÉCOLE"), (24, "a " * 12)]
    items = [
        (seed, generate_text(-seed, 2 * seed, vocabulary=3)) for seed in range(1, 12)
    ] + edge_case_items
    docs = make_documents_df(spark, texts)
    benchmark = make_df(spark, BENCHMARK_SCHEMA, items + items[:3])
    expected = [maximal_matches(text, items, 4) for text in texts]
    actual = collect_by_id(find_overlaps(docs, benchmark, search))
    for doc_id, matches in enumerate(expected):
        matched_positions = {
            position
            for start, length, _, _ in matches
            for position in range(start, start + length)
        }
        assert actual[doc_id][1:] == (
            len(words_of(texts[doc_id])),
            matches,
            len(matched_positions),
        )
    clean_ids = [(doc_id,) for doc_id, matches in enumerate(expected) if not matches]
    assert (
        collect_sorted(
            remove_contaminated(
                corpora.with_conflicting_columns(docs), benchmark, search
            ),
            "doc_id",
        )
        == clean_ids
    )


def test_contamination_threshold_is_ten_consecutive_words(spark):
    item_words = generate_text(1, 30).split()
    texts = [
        " ".join(item_words[:9]),
        " ".join(item_words[9:18]),
        ", ".join(item_words[5:15]).upper(),
        " ".join(item_words[2:]),
    ]
    texts += [f"{generate_text(2, 200_000)} {' '.join(item_words[2:])}"]
    overlaps = find_overlaps(
        make_documents_df(spark, texts, 1),
        make_df(spark, BENCHMARK_SCHEMA, [(7, " ".join(item_words))]),
    )
    assert collect_sorted(overlaps, "doc_id", "n_hit") == [
        (0, 0),
        (1, 0),
        (2, 10),
        (3, 28),
        (4, 28),
    ]
    assert collect_sorted(longest_matches(overlaps)) == [("7", 28, 3, 0, 2)]


def test_handles_null_ids_duplicate_rows_and_empty_tables(spark):
    docs = make_df(
        spark, DOCUMENTS_SCHEMA, [(1, "leak"), (1, "leak"), (1, "fine"), (None, "leak")]
    )
    benchmark = make_df(spark, BENCHMARK_SCHEMA, [(None, "leak")])
    overlaps = find_overlaps(
        corpora.with_conflicting_columns(docs),
        corpora.with_conflicting_columns(benchmark),
    )
    assert collect_sorted(overlaps, "doc_id", "matches.item_id") == [
        (None, [""]),
        (1, []),
        (1, [""]),
        (1, [""]),
    ]
    assert remove_contaminated(docs, benchmark.limit(0)).count() == 4
    assert collect_sorted(find_overlaps(docs.limit(0), benchmark)) == []


def test_overlap_report_matches_ngram_lookup(spark, sample):
    ngram_index = defaultdict(set)
    for item_id, text in corpora.read_sample_rows(sample, "benchmark"):
        words = words_of(text)
        for start in range(max(len(words) - 9, 1)):
            ngram_index[tuple(words[start : start + 10])].add(str(item_id))
    ngram_sizes = set(map(len, ngram_index))
    report = queries.benchmark_overlap(spark, sample)
    actual = collect_by_id(report)
    for doc_id, text, *_ in corpora.read_sample_rows(sample, "documents"):
        words = words_of(text)
        ngrams = [
            (start, tuple(words[start : start + size]))
            for size in ngram_sizes
            for start in range(len(words) - size + 1)
        ]
        matched_positions = {
            start + offset
            for start, ngram in ngrams
            if ngram in ngram_index
            for offset in range(len(ngram))
        }
        item_ids = sorted(
            {item_id for _, ngram in ngrams for item_id in ngram_index.get(ngram, ())}
        )
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        assert actual[doc_id][1:6] == (
            len(words),
            len(matched_positions),
            len(item_ids),
            digest,
            bool(matched_positions),
        )
    assert any(
        row.contaminated for row in actual.values()
    ) and "Exchange" not in physical_plan(report)
