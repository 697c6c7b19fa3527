"""Pipeline that turns raw documents into packed training windows.

Each stage takes the Spark session, the previous stage's output and the table directory. All stages
but the last preserve the input columns. Each result is materialized as Parquet in the shared
directory and read back, so losing an executor never requires recomputing more than one stage.

All stages tolerate nulls, empty or very long texts, duplicate rows, extra columns and empty tables.
See the operator each stage calls for how these cases are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.llm import decontamination, language, packing, secret_scan
from cohortline.llm.frames import materialize_parquet, use_small_batches
from cohortline.llm.jaccard import JaccardJoin
from cohortline.llm.queries import is_held_out, read_corpus


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters or have an ambiguous language. Drops all rows if none is labeled."""
    use_small_batches(spark)
    return language.filter_by_language(
        docs, language.train(docs.filter(~is_held_out()))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each cluster of exact and near duplicates, and deduplicate identical rows."""
    return JaccardJoin(docs).deduplicated()


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with the benchmark or contain an entire shorter item."""
    use_small_batches(spark)
    return decontamination.remove_contaminated(
        docs, read_corpus(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars``. No documents are dropped."""
    return secret_scan.redact_secrets(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into windows that each match the source mixture, returning segments with their token IDs."""
    use_small_batches(spark)
    return packing.pack_documents(docs).withColumn("ids_crc32", F.crc32("token_ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_parquet(stage(spark, docs, sf_dir), name)
    return docs
