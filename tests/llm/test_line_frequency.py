import random
import re
from collections import Counter

from cohortline.llm import queries
from cohortline.llm.line_frequency import CleaningThresholds, clean_documents
from tests.helpers import make_df, physical_plan, collect_sorted
from tests.llm import corpora
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    collect_by_id,
    make_documents_df,
    generate_text,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def reference_metrics(text):
    words = split_on_whitespace(text)
    lines = [line for line in text.split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    counts = (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        n_repeat_words,
    )
    return *counts, len(words) < 10 or 100 * n_repeat_words > 20 * len(words)


def normalize_line(line):
    return re.sub("[0-9]+", "0", " ".join(split_on_whitespace(line.lower())))


def test_quality_metrics_match_brute_force(spark):
    fragments = ["a ", "b ", "a\n", "<é😀>\t", "\r\n", "\x0b", "\u00a0"]
    texts = [
        "".join(random.Random(seed).choices(fragments, k=seed)) for seed in range(150)
    ]
    texts += [
        f"a b c d e {generate_text(0, num_words)} a b c d e" for num_words in (39, 40)
    ]
    texts += [
        "a a a a a",
        "a a a a a a",
        generate_text(0, 60_000, vocabulary=12),
        *corpora.EDGE_CASE_TEXTS,
    ]
    expected = [
        (doc_id, *reference_metrics(text or "")) for doc_id, text in enumerate(texts)
    ]
    assert (
        collect_sorted(
            clean_documents(make_documents_df(spark, texts)), "doc_id", *METRIC_COLUMNS
        )
        == expected
    )


def test_removes_lines_by_per_host_document_frequency(spark):
    def make_page(seed, *lines):
        return "\n".join([*lines, "", generate_text(seed, 12)])

    rows = [
        (n, make_page(n, f" Page  {n} OF 40", *["at the limit"] * (n < 3)), None, "big")
        for n in range(4)
    ]
    rows += [(n, make_page(n), None, "big") for n in range(4, 9)] + [
        (9, make_page(9, "page 1 of 2"), None, "other")
    ]
    rows += [
        (n, make_page(n, "most of a small host"), None, None) for n in (10, 11, 12)
    ]
    rows += [
        (13, f"page 7 of 9\n{generate_text(13, 9)}", None, "big"),
        (14, make_page(14, *["again"] * 4), None, "big"),
    ]
    cleaned = collect_by_id(
        clean_documents(
            make_df(spark, DOCUMENTS_SCHEMA, rows), CleaningThresholds(max_documents=3)
        )
    )
    assert [doc_id for doc_id in range(15) if cleaned[doc_id].removed_lines == [0]] == [
        0,
        1,
        2,
        3,
        10,
        11,
        12,
        13,
    ]
    assert (cleaned[0].text, cleaned[0].n_kept_words, cleaned[9].text) == (
        make_page(0, "at the limit"),
        15,
        rows[9][1],
    )
    assert [
        (row.doc_id, row.depleted, row.base_failed)
        for row in cleaned.values()
        if not row.kept
    ] == [(13, 1, 0)]


def test_counts_duplicate_rows_once_and_null_id_documents_separately(spark):
    rows = [(1, generate_text(1, 12))] * 20 + [
        (None, f"menu\n{generate_text(seed, 12)}") for seed in range(2, 5)
    ]
    docs_df = corpora.with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, rows))
    actual = collect_sorted(clean_documents(docs_df), "doc_id", "removed_lines", "kept")
    assert actual == [(None, [0], True)] * 3 + [(1, [], True)] * 20
    assert collect_sorted(clean_documents(docs_df.limit(0))) == []


def test_cleaned_texts_match_brute_force(spark, sample):
    rows = [
        (doc_id, text, None, f"host{doc_id % 2}")
        for doc_id, text, *_ in corpora.read_sample_rows(sample, "documents")
    ]
    doc_freq = Counter(
        pair
        for _, text, _, host in rows
        for pair in {(host, normalize_line(line)) for line in text.split("\n")}
    )
    cleaned = collect_by_id(clean_documents(make_df(spark, DOCUMENTS_SCHEMA, rows)))
    for doc_id, text, _, host in rows:
        expected = "\n".join(
            line
            for line in text.split("\n")
            if not normalize_line(line) or doc_freq[host, normalize_line(line)] <= 10
        )
        assert (cleaned[doc_id].text, cleaned[doc_id].n_kept_words) == (
            expected,
            len(split_on_whitespace(expected)),
        )
    assert any(row.removed_lines for row in cleaned.values())


def test_quality_query_matches_reference_and_uses_no_python_udfs(spark, sample):
    report_df = queries.document_quality(spark, sample)
    expected = [
        (doc_id, *reference_metrics(text))
        for doc_id, text, *_ in sorted(corpora.read_sample_rows(sample, "documents"))
    ]
    assert collect_sorted(report_df, "doc_id", *METRIC_COLUMNS) == expected
    assert report_df.filter("kept AND base_failed").isEmpty() and not re.search(
        "Python|Arrow", physical_plan(report_df)
    )
