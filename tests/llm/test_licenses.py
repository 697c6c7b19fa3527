import random

import pytest

from cohortline.llm import queries
from cohortline.llm.licenses import Notice, find_notices
from tests.helpers import make_df, collect_sorted
from tests.llm import corpora
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    collect_by_id,
    make_documents_df,
    generate_text,
    words_of,
)


def reference_edit_distance(source, target):
    costs = list(range(len(target) + 1))
    for source_char in source:
        prev_costs, costs = costs, [costs[0] + 1]
        for i, target_char in enumerate(target):
            costs.append(
                min(
                    prev_costs[i] + (source_char != target_char),
                    prev_costs[i + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def brute_force_best_matches(text, notice):
    words = words_of(text)
    matches = []
    matched_positions = set()
    spans = [
        (start, end)
        for start in range(len(words))
        for end in range(start + 1, min(start + 7, len(words) + 1))
    ]
    for edits, start, end in sorted(
        (reference_edit_distance(" ".join(words[slice(*span)]), notice.phrase), *span)
        for span in spans
    ):
        if edits <= notice.max_edits and matched_positions.isdisjoint(
            range(start, end)
        ):
            matched_positions.update(range(start, end))
            matches.append((start, edits))
    return sorted(matches)


def test_seeded_fuzzy_search_matches_brute_force(spark):
    notice = Notice("gpl", "general public license", 3)
    rng = random.Random(0)

    # The misspellings are synthetic test data.
    def misspell_phrase():
        chars = list(notice.phrase)
        for _ in range(rng.randrange(6)):
            pos = rng.randrange(len(chars))
            chars[pos : pos + rng.randrange(2)] = rng.choices(
                "xé l", k=rng.randrange(2)
            )
        return "".join(chars)

    texts = [
        f"{generate_text(seed, seed % 3)} {misspell_phrase()} {generate_text(seed, seed % 2)} {misspell_phrase()}"
        for seed in range(200)
    ]
    results = collect_by_id(find_notices(make_documents_df(spark, texts), [notice]))
    for doc_id, text in enumerate(texts):
        assert [
            (match.word, match.edits) for match in results[doc_id].notices
        ] == brute_force_best_matches(text, notice)


def test_span_offsets_refer_to_original_text(spark):
    texts = [
        "😀 Under the MIT\n * Licence.",
        "submit licenses",
        f"{generate_text(0, 100_000)} Apache-License",
    ]
    texts += ["mit-license" * 2]
    results = collect_by_id(find_notices(make_documents_df(spark, texts)))
    matches = [
        [(m.label, text[m.start : m.end], m.edits) for m in results[doc_id].notices]
        for doc_id, text in enumerate(texts)
    ]
    assert matches == [
        [("mit", "MIT\n * Licence", 1)],
        [],
        [("apache", "Apache-License", 0)],
        [],
    ]


def test_handles_edge_case_inputs(spark):
    rows = [
        *enumerate(corpora.EDGE_CASE_TEXTS),
        (None, "two words"),
        (None, "two words"),
    ]
    docs_df = corpora.with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, rows))
    assert [tuple(row) for row in find_notices(docs_df).collect()] == [
        (doc_id, len(words_of(text)), []) for doc_id, text in rows
    ]
    assert collect_sorted(find_notices(docs_df.limit(0))) == []
    with pytest.raises(ValueError, match="fewer edits"):
        find_notices(docs_df, [Notice("any", "ab", 2)])


def test_license_query_counts_all_exact_matches(spark, sample):
    labels = {
        "mit license": "mit",
        "apache license": "apache",
        "general public license": "gpl",
    }
    results = collect_by_id(queries.license_notices(spark, sample))
    for doc_id, text, *_ in corpora.read_sample_rows(sample, "documents"):
        words = words_of(text)
        ngrams = [
            (pos, " ".join(words[pos : pos + size]))
            for size in (2, 3)
            for pos in range(len(words) - size + 1)
        ]
        matches = {pos: labels[ngram] for pos, ngram in ngrams if ngram in labels}
        position_bounds = min(matches, default=None), max(matches, default=None)
        assert results[doc_id][1:6] == (
            len(words),
            len(matches),
            *position_bounds,
            ",".join(sorted(set(matches.values()))),
        )
        assert (
            set(matches.values()) <= set(results[doc_id].labels.split(","))
            and 0 <= results[doc_id].score <= 1
        )
    assert {"mit", "proprietary"} <= {row.labels for row in results.values()}
