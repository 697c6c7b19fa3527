"""Small test corpora. All texts, addresses and credentials are synthetic."""

import random
import re

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.helpers import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_SCHEMA = "item_id long, text string"
PAGES_SCHEMA = "page_id long, url string, html string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "?!",
    "x",
    "ÉCOLE école\u00a0日本語 😀 İi",
    "a\x00b\x7fc\x85d",
    "z" * 70_000,
]

# Column names that the operators use internally, plus some that are awkward to quote.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "node",
    "matches",
    "n_words",
    "score",
    "start",
    "line",
    "host",
    "_word",
    "__________",
    "a.b",
)


def words_of(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def generate_text(seed, num_words, vocabulary=5_000):
    word_ids = random.Random(seed).choices(range(vocabulary), k=num_words)
    return " ".join(
        str(word_id).translate(str.maketrans("0123456789", "aeioutnsrl"))
        for word_id in word_ids
    )


def make_documents_df(spark, texts, num_partitions=3):
    return make_df(spark, DOCUMENTS_SCHEMA, list(enumerate(texts))).repartition(
        num_partitions
    )


def with_conflicting_columns(df):
    return df.select(
        "*", *[F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def collect_by_id(df):
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}


def read_sample_rows(folder, table):
    return [
        tuple(row.values())
        for row in pq.read_table(f"{folder}/{table}.parquet").to_pylist()
    ]
