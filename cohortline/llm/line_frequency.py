"""Remove boilerplate lines that repeat across a host's documents, using only built-in expressions.

Counting shuffles only 64-bit line hashes, and every count is partially aggregated map-side, so
neither a very large host nor a very common line causes skew. Texts are shuffled only if selected.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortline.llm.frames import fields, let, checkpoint_and_cleanup, text_or_empty
from cohortline.llm.text_measures import compute_text_metrics


@dataclass(frozen=True)
class CleaningThresholds:
    """Thresholds for removing lines and rejecting documents.

    A line is removed if it occurs in more than ``max_documents`` of a host's documents, or in more
    than ``max_host_share`` of them and at least ``min_shared``. A document fails the base checks if it
    has fewer than ``min_words`` words or more than ``max_repeat_percent`` of them are in repeats. It is
    flagged as depleted if line removal leaves fewer than ``min_words`` words, or less than
    ``min_kept_share`` of the original words.
    """

    max_documents: int = 10
    max_host_share: float = 0.5
    min_shared: int = 3
    min_words: int = 10
    max_repeat_percent: int = 20
    min_kept_share: float = 0.2


def _host_hash() -> Column:
    return F.xxhash64("source")


def _document_key() -> Column:
    return F.struct("doc_id", F.xxhash64(_host_hash(), "text").alias("content")).alias(
        "key"
    )


def _line_digests() -> Column:
    """Return the ``line`` hash, line ``number`` and ``words`` count of each non-blank line.

    Case, whitespace and numbers are normalized before hashing.
    """
    normalized = F.regexp_replace(
        F.lower(text_or_empty()), r"[\x20\x09\x0B-\x0D]{2,}|[\x09\x0B-\x0D]", " "
    )
    lines = F.transform(
        F.split(F.regexp_replace(normalized, "[0-9]+", "0"), "\n"),
        lambda line: F.trim(line),
    )

    def build_digest(line: Column, index: Column) -> Column:
        n_words = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "))) + 1
        digest = F.struct(
            F.xxhash64(_host_hash(), line).alias("line"),
            index.alias("number"),
            n_words.alias("words"),
        )
        return F.when(line != "", digest)

    return F.array_compact(F.transform(lines, build_digest))


def _find_removed_lines(docs: DataFrame, thresholds: CleaningThresholds) -> DataFrame:
    """Return ``removed_lines`` and ``removed_words`` for each document that has lines to remove."""
    digests = docs.select(
        _document_key(), _host_hash().alias("host"), _line_digests().alias("lines")
    )
    deduped = checkpoint_and_cleanup(digests.dropDuplicates(["key"]))
    host_counts = checkpoint_and_cleanup(
        deduped.groupBy("host").agg(F.count("*").alias("host_documents"))
    )
    by_line = deduped.select(
        "host", F.explode(F.array_distinct("lines.line")).alias("line")
    ).groupBy("host", "line")
    doc_freq = F.col("count")
    candidates = by_line.count().filter(
        doc_freq >= min(thresholds.min_shared, thresholds.max_documents + 1)
    )
    is_frequent = (doc_freq > thresholds.max_documents) | (
        doc_freq > thresholds.max_host_share * F.col("host_documents")
    )
    frequent_lines = checkpoint_and_cleanup(
        candidates.join(host_counts, "host").filter(is_frequent).select("line")
    )
    removed = (
        deduped.select("key", F.inline("lines"))
        .join(frequent_lines, "line", "left_semi")
        .groupBy("key")
    )
    line_numbers = F.sort_array(F.collect_list("number"))
    return checkpoint_and_cleanup(
        removed.agg(
            line_numbers.alias("removed_lines"), F.sum("words").alias("removed_words")
        )
    )


def _drop_lines(lines: Column, line_numbers: Column) -> Column:
    kept_indices = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), line_numbers)
    return F.array_join(F.transform(kept_indices, lambda index: lines[index]), "\n")


def clean_documents(
    docs: DataFrame, thresholds: CleaningThresholds = CleaningThresholds()
) -> DataFrame:
    """Return the cleaned ``text`` and quality flags for every row of ``docs`` (``doc_id``, ``source``, ``text``).

    ``source`` identifies the host. Besides ``doc_id`` and the ``compute_text_metrics`` fields of the
    original text, the result has ``removed_lines`` (zero-based line numbers), ``n_kept_words``, and the
    flags ``base_failed``, ``depleted`` and ``kept`` (true if neither of the others is set). A count
    exactly at a threshold passes, and blank lines are never removed.

    Texts are never truncated. A null text is treated as empty and therefore fails. Null sources are
    grouped as one host. Duplicate rows count as one document but each produce an output row; rows with
    the same id or a null id are distinguished by their text. Extra columns are ignored, and empty
    input returns an empty result.
    """
    with_metrics = docs.select(
        "doc_id", _document_key(), "text", fields(compute_text_metrics(text_or_empty()))
    )
    joined = with_metrics.join(_find_removed_lines(docs, thresholds), "key", "left")
    n_words = F.col("n_words")
    removed_lines = F.coalesce("removed_lines", F.array())
    n_kept = n_words - F.coalesce("removed_words", F.lit(0))
    failed = (n_words < thresholds.min_words) | (
        100 * F.col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    depleted = (n_kept < n_words) & (
        (n_kept < thresholds.min_words) | (n_kept < thresholds.min_kept_share * n_words)
    )
    output_columns = {
        "text": let(
            F.split(text_or_empty(), "\n"),
            lambda lines: _drop_lines(lines, removed_lines),
        ),
        "removed_lines": removed_lines,
        "n_kept_words": n_kept,
        "base_failed": failed,
        "depleted": depleted,
        "kept": ~failed & ~depleted,
    }
    return joined.withColumns(output_columns).drop("key", "removed_words")
