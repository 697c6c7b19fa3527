import os
import threading
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from cohortline.session import build_session
from cohortline.sources.manifest import ManifestStore
from tests.helpers import write_table_folder
from tests.odd_tables import generate_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        # Use a time zone with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_dir / "catalog"),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={tmp_dir}",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR names no sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory):
    return write_table_folder(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return write_table_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def configure(spark):
    """Override Spark configuration for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def large_data_plans(configure, monkeypatch):
    """Force the large-data code paths by disabling automatic broadcast joins and lowering the hot-key threshold."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr("cohortline.operators.skew.SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr("cohortline.operators.skew.MIN_HOT_ROWS", 3)
    monkeypatch.setattr("cohortline.operators.skew.MAX_HOT_KEYS", 20)


@pytest.fixture
def with_stops(monkeypatch):
    """Retry a job until it completes, injecting a failure after the first commit of each attempt.

    In-flight writes leave orphaned files with no manifest. ``between`` is called after each failure.
    """
    original_commit = ManifestStore.commit

    def run_with_failures(job, between=lambda: None):
        for attempt in range(30):
            first_commit_lock = threading.Lock()

            def commit_then_fail(store, base, **changes):
                if first_commit_lock.acquire(blocking=False):
                    manifest = original_commit(store, base, **changes)
                    # Marking a load as finished is its final commit, so let it succeed and return its counts.
                    if manifest.receipts.get("finished") != base.receipts.get(
                        "finished"
                    ):
                        return manifest
                raise InterruptedError("stopped by the test")

            with monkeypatch.context() as patch:
                patch.setattr(ManifestStore, "commit", commit_then_fail)
                try:
                    result = job()
                except (InterruptedError, StreamingQueryException) as error:
                    assert "stopped by the test" in str(error)
                    between()
                    continue
            assert attempt > 0
            return result
        pytest.fail("the job never ran out of writes")

    return run_with_failures
