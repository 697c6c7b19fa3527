"""Predefined corpus reports over a folder containing the ``documents``, ``pages`` and ``benchmark`` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.llm import (
    decontamination,
    language,
    licenses,
    line_frequency,
    packing,
    page_diff,
)
from cohortline.llm.jaccard import JaccardJoin
from cohortline.sources.folder import table_path

# License phrases whose exact matches are counted in the license report.
COUNTED_PHRASES = ("mit license", "apache license", "general public license")


def read_corpus(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, table_name))


def _join_distinct(values: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(values)), ",")


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Return the main text of each page, with site boilerplate removed."""
    texts = page_diff.extract_main_text(read_corpus(spark, folder, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return texts.select(
        "page_id", "url", "text", n_chars, "partner_id", "n_shared_lines"
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark 10-grams, and which items match."""
    docs = read_corpus(spark, folder, "documents")
    benchmark = read_corpus(spark, folder, "benchmark")
    item_ids = F.col("matches.item_id")
    return decontamination.find_overlaps(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(F.array_distinct(item_ids)).cast("long").alias("n_items"),
        F.sha2(_join_distinct(item_ids), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.coalesce(F.array_max("matches.length"), F.lit(0)).alias("longest_match"),
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece in 2,048-token windows that match the corpus source mixture."""
    pieces = packing.pack_documents(read_corpus(spark, folder, "documents"))
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Report the exact and fuzzy license matches in each document. ``score`` is the best match's similarity."""
    exact_matches = F.filter(
        "notices",
        lambda notice: (notice.edits == 0) & notice.phrase.isin(*COUNTED_PHRASES),
    )
    scores = F.transform(
        "notices", lambda notice: 1 - notice.edits / F.length(notice.phrase)
    )
    spans = F.transform(
        "notices",
        lambda notice: F.concat_ws(":", notice.label, notice.start, notice.end),
    )
    return licenses.find_notices(read_corpus(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        F.size(exact_matches).cast("long").alias("n_base"),
        F.array_min(exact_matches.word).alias("first_word"),
        F.array_max(exact_matches.word).alias("last_word"),
        _join_distinct(exact_matches.label).alias("base_labels"),
        _join_distinct(F.col("notices.label")).alias("labels"),
        F.coalesce(F.array_max(scores), F.lit(0.0)).alias("score"),
        F.array_join(spans, ",").alias("spans"),
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count, at a word 5-gram Jaccard threshold of 0.8."""
    return (
        JaccardJoin(read_corpus(spark, folder, "documents"))
        .classes()
        .select("doc_id", "class_id", "n_links")
    )


def is_held_out() -> Column:
    """Flag the 20% of documents, chosen by id hash, that are excluded from training. Null ids are never held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of each document with a model trained without the ``held_out`` documents."""
    docs = read_corpus(spark, folder, "documents")
    predictions = language.identify_languages(
        docs, language.train(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "lang_pred",
        "score",
        "runner_up",
        "ambiguous",
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text metrics and whether it is kept after removing its source's boilerplate lines."""
    cleaned = line_frequency.clean_documents(read_corpus(spark, folder, "documents"))
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    n_frequent_lines = F.size("removed_lines").cast("long").alias("n_frequent_lines")
    return cleaned.select(
        "doc_id", *metric_cols, "base_failed", "kept", n_frequent_lines, "n_kept_words"
    )
