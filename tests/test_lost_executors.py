"""Test that results stay correct when shuffle output is lost partway through the stage that reads it."""

import threading
from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from cohortline import schemas
from cohortline.operators.numbering import add_ordered_row_numbers
from cohortline.operators.skew import join_dimension
from cohortline.schemas import LONG
from cohortline.sources.table import Table

NUM_PARTITIONS = 400
NUM_ROWS = 60_000


@pytest.fixture
def losing_shuffle_output(spark, configure):
    configure("spark.sql.shuffle.partitions", str(NUM_PARTITIONS))
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    status_tracker = spark.sparkContext.statusTracker()
    spark_env = spark.sparkContext._jsc.sc().env()

    @contextmanager
    def simulate_shuffle_loss():
        finished = threading.Event()
        output_lost = threading.Event()

        def drop_shuffle_output_mid_stage():
            while not finished.wait(0.002) and not output_lost.is_set():
                for stage in filter(
                    None,
                    map(
                        status_tracker.getStageInfo, status_tracker.getActiveStageIds()
                    ),
                ):
                    if stage.numTasks == NUM_PARTITIONS and stage.numCompletedTasks:
                        spark_env.mapOutputTracker().removeOutputsOnExecutor(
                            spark_env.executorId()
                        )
                        output_lost.set()

        watcher = threading.Thread(target=drop_shuffle_output_mid_stage)
        watcher.start()
        try:
            yield
        finally:
            finished.set()
            watcher.join()
        assert output_lost.is_set()

    return simulate_shuffle_loss


def test_salted_join_writes_rows_exactly_once_with_unique_ids(
    spark, tmp_path, losing_shuffle_output
):
    facts_df = spark.range(0, NUM_ROWS, 1, 16).selectExpr(
        "id AS fact", "if(id % 3 = 0, 0, id) AS key"
    )
    table = Table(
        spark, str(tmp_path), schemas.columns(id=LONG, fact=LONG), serial="id"
    )
    joined_df = join_dimension(facts_df, spark.range(NUM_ROWS).toDF("key"), "key")
    with losing_shuffle_output():
        write_result = table.replace(joined_df)
    totals = (
        table.read()
        .agg(
            F.count("*"), F.count_distinct("fact"), F.count_distinct("id"), F.max("id")
        )
        .first()
    )
    assert totals == (NUM_ROWS, NUM_ROWS, NUM_ROWS, table.manifest.last_id)
    assert write_result.rows == NUM_ROWS


def test_row_numbers_stay_consecutive(spark, losing_shuffle_output):
    with losing_shuffle_output():
        numbered_df = add_ordered_row_numbers(
            spark.range(NUM_ROWS).selectExpr("-id AS key"), ["key"], "number"
        )
    assert numbered_df.groupBy(F.col("number") - F.col("key")).count().collect() == [
        (NUM_ROWS - 1, NUM_ROWS)
    ]
