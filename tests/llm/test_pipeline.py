"""Tests for the corpus pipeline. The texts and password in this module are synthetic."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from cohortline.llm.frames import materialize_parquet, use_small_batches
from cohortline.llm.tokens import Encoder
from tests.helpers import make_df, collect_sorted
from tests.llm import corpora
from tests.llm.corpora import BENCHMARK_SCHEMA, DOCUMENTS_SCHEMA, generate_text

BENCHMARK_ITEM = generate_text(99, 15)
TEXTS = {
    1: generate_text(1, 80),
    2: f"{generate_text(1, 80)} more",
    3: f"{generate_text(3, 40)} {BENCHMARK_ITEM}",
    4: f"{generate_text(4, 40)} password=made-up",
    5: None,
    6: "",
    7: "12 34",
    8: generate_text(8, 30_000),
    None: generate_text(9, 20),
}


@pytest.fixture
def folder(spark, tmp_path):
    make_df(spark, BENCHMARK_SCHEMA, [(1, BENCHMARK_ITEM), (None, None)]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_transforms_previous_stage_output(spark, folder):
    rows = [
        (doc_id, text, "en" if doc_id else None, "web" if doc_id else None)
        for doc_id, text in TEXTS.items()
    ]
    docs_df = input_df = corpora.with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, [*rows, rows[0]])
    )
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    expected_ids_by_stage = [
        [None, 1, 1, 2, 3, 4, 8],
        [None, 1, 3, 4, 8],
        [None, 1, 4, 8],
        [None, 1, 4, 8],
    ]
    for (name, stage), expected_ids in zip(
        filter_stages, expected_ids_by_stage, strict=True
    ):
        docs_df = materialize_parquet(stage(spark, docs_df, folder), name)
        assert docs_df.dtypes == input_df.dtypes and collect_sorted(
            docs_df, "doc_id"
        ) == list(zip(expected_ids))
    assert docs_df.filter("n_chars = length(text)").count() == 4

    pieces = pack_stage(spark, docs_df, folder).orderBy("start").collect()
    tokenizer = Tokenizer.from_str(Encoder().definition)
    for doc_id in expected_ids_by_stage[-1]:
        token_ids = np.frombuffer(
            b"".join(piece.token_ids for piece in pieces if piece.doc_id == doc_id),
            "<u4",
        ).tolist()
        assert (tokenizer.decode(token_ids[:-1]), token_ids[-1]) == (
            TEXTS[doc_id].replace("made-up", "[REDACTED]"),
            1,
        )


def test_each_stage_handles_edge_case_rows_in_isolation(spark, folder):
    docs_df = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(None, text, "en") for text in corpora.EDGE_CASE_TEXTS] * 2,
    )
    counts = [
        stage(spark, docs_df, folder).count() for _, stage in corpus_pipeline.STAGES
    ]
    assert counts[:4] == [8, 8, 16, 16] and counts[4] >= 16


def test_limits_arrow_batch_size_unless_already_configured(spark, configure):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    configure(config_key, "9m")
    use_small_batches(materialize_parquet(spark.range(1), "row").sparkSession)
    assert spark.conf.get(config_key) == "9m"
    spark.conf.unset(config_key)
    use_small_batches(materialize_parquet(spark.range(1), "row").sparkSession)
    assert spark.conf.get(config_key) == "4m"


def test_empty_corpus_produces_empty_output(spark, folder):
    make_df(spark, DOCUMENTS_SCHEMA, []).write.parquet(f"{folder}/documents.parquet")
    assert collect_sorted(corpus_pipeline.run(spark, folder)) == []
