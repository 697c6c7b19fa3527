"""Tests for warehouse tables and snapshots."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cohortline import schemas
from cohortline.jobs.adoption import adopt_tables
from cohortline.schemas import LONG, TEXT, TIME
from cohortline.sources.files import Files
from cohortline.sources.manifest import WriteId, ManifestStore
from cohortline.sources.snapshot import Snapshot
from cohortline.sources.table import Table
from cohortline.sources.warehouse import Warehouse
from cohortline.streaming.changes import ChangeLog
from tests.helpers import parse_ts, make_df, parse_date, collect_sorted

NOTES = schemas.columns(id=LONG, time=TIME, text=TEXT)
CHANGES_SCHEMA = "id long, time timestamp_ntz, text string, removed boolean"


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "a table [1]")


def test_append_is_idempotent_per_write_id(spark, path):
    Table(spark, path, NOTES).append(
        make_df(spark, "text string, id int", [("a", 1)]),
        WriteId("first"),
        origin="test",
    )
    reopened_table = Table(spark, path, NOTES)
    write_result = reopened_table.append(
        make_df(spark, NOTES, [(2,), (3,)]), WriteId("first")
    )
    assert (write_result.rows, write_result.notes) == (1, {"origin": "test"})
    assert collect_sorted(reopened_table.read()) == [(1, None, "a")]


def test_new_table_is_empty_with_declared_schema(spark, path):
    table = Table(spark, path, NOTES)
    table.create()
    table.create()
    assert table.manifest.version == 1
    assert table.read().dtypes == make_df(spark, NOTES, []).dtypes
    assert table.read().collect() == []


def test_uncommitted_write_is_not_visible(spark, path, monkeypatch):
    table = Table(spark, path, NOTES)
    table.append(make_df(spark, NOTES, [(1,)]))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(ManifestStore, "commit", lambda *_, **__: 1 / 0)
        table.replace(make_df(spark, NOTES, [(2,)]))
    assert collect_sorted(table.read(), "id") == [(1,)]
    assert len(table.unused_folders()) == 1


def test_existing_reader_is_isolated_from_replace(spark, path):
    table = Table(spark, path, NOTES)
    table.append(make_df(spark, NOTES, [(1,)]))
    original_df = table.read()
    table.replace(original_df.selectExpr("id + 1 AS id"))
    assert collect_sorted(original_df, "id") == [(1,)]
    assert collect_sorted(table.read(), "id") == [(2,)]


def test_two_writers_cannot_commit_the_same_version(spark, path):
    first_writer, second_writer = (
        ManifestStore(Files(spark, path), path) for _ in range(2)
    )
    base_manifest = second_writer.latest()
    first_writer.commit(base_manifest, rows=1)
    with pytest.raises(FileExistsError):
        second_writer.commit(base_manifest, rows=2)
    assert second_writer.latest().rows == 1


def test_opening_table_reads_only_latest_manifest(spark, path, monkeypatch):
    table = Table(spark, path, NOTES)
    opened_files = []
    table.append(make_df(spark, NOTES, [(1,)]))
    for batch_id in range(100):
        table.mark(WriteId("stream", batch_id))
    original_read_line = Files.read_line
    monkeypatch.setattr(
        Files,
        "read_line",
        lambda fs, file: opened_files.append(file) or original_read_line(fs, file),
    )
    assert collect_sorted(Table(spark, path, NOTES).read(), "id") == [(1,)]
    assert [Path(file).name for file in opened_files] == ["00000101.json"]
    with pytest.raises(ValueError, match="already has its write 99"):
        table.append(make_df(spark, NOTES, [(2,)]), WriteId("stream", 0))


def test_merge_upserts_by_key_and_generates_missing_ids(spark, path):
    table = Table(spark, path, NOTES, serial="id")
    table.append(make_df(spark, NOTES, [(1, None, "a"), (2, "2024-02-05", "b")]))
    table.merge(make_df(spark, NOTES, [(2, None, "B"), (None, None, "c")]), "id")
    assert collect_sorted(table.read())[:2] == [(1, None, "a"), (2, None, "B")]
    assert collect_sorted(table.read().filter("id > 2"), "text") == [("c",)]


@pytest.mark.parametrize("compacting", [False, True])
def test_change_log_returns_latest_row_per_key(spark, path, compacting):
    change_log = ChangeLog(
        Warehouse(spark, path), "notes", NOTES, ["id", "time"], monthly_by="time"
    )
    batches = [
        [(1, "2024-01-05", "a"), (2, "2024-02-05", "b"), (3, "2024-02-06", "c")],
        [(2, "2024-02-05", "B"), (3, "2024-02-06", None, True)],
        [(2, "2024-02-05", None), (4, "2024-03-05", "d")],
        [(3, "2024-02-06", "back"), (4, "2024-03-05", None, True)],
    ]
    for batch_id, changes in enumerate(batches):
        change_log.record(
            make_df(spark, CHANGES_SCHEMA, changes), WriteId("stream", batch_id)
        )
        if compacting:
            change_log.compact()
    assert collect_sorted(change_log.read(), "id", "text") == [
        (1, "a"),
        (2, None),
        (3, "back"),
    ]
    assert collect_sorted(change_log.read(among=spark.range(3, 9)), "id", "text") == [
        (3, "back")
    ]
    assert len(change_log.read(months=[parse_date("2024-01-01")]).inputFiles()) == 1
    assert change_log.table.manifest.rows == (3 if compacting else 9)


def test_catalog_exposes_current_tables_to_sql(spark, path, odd_folder):
    Warehouse(spark, path).create_tables("shop")
    assert (
        spark.sql("SELECT * FROM shop.events JOIN shop.users USING (user_id)").collect()
        == []
    )
    adopt_tables(spark, odd_folder, path)
    warehouse = Warehouse(spark, path)
    for event_ts in ("2031-01-05", "2031-02-05"):
        warehouse.events.append(
            make_df(spark, schemas.EVENTS, [(None, 1, event_ts, "signup")])
        )
    warehouse.subscriptions.merge(warehouse.subscriptions.read().drop("plan"), "sub_id")
    for name, df in warehouse.core_tables()._asdict().items():
        assert spark.table(f"shop.{name}").dtypes == df.dtypes
        assert (
            collect_sorted(spark.sql(f"SELECT * FROM shop.{name}"))
            == collect_sorted(df)
            != []
        )


def test_rows_are_sorted_within_files(spark, path):
    rows = [(i, f"2024-0{i % 2 + 1}-05", str(i * 7 % 10)) for i in range(40)]
    Table(spark, path, NOTES, monthly_by="time", sorted_by=["text"]).append(
        make_df(spark, NOTES, rows)
    )
    text_columns = [
        pq.ParquetFile(file).read()["text"].to_pylist()
        for file in Path(path).rglob("*.parquet")
    ]
    assert len(text_columns) == 2 and all(
        column == sorted(column) for column in text_columns
    )


def test_rejects_null_partition_column(spark, path):
    with pytest.raises(Exception, match="time must not be null"):
        Table(spark, path, NOTES, monthly_by="time").append(
            make_df(spark, NOTES, [(1,)])
        )


def test_generated_ids_continue_after_adopted_ids(spark, path, tmp_path):
    existing_dir = tmp_path / "existing"
    make_df(
        spark, NOTES, [(2**40, "2024-01-05"), (7, "2024-02-05")]
    ).write.partitionBy("id").parquet(str(existing_dir))
    original_files = sorted(existing_dir.iterdir())
    table = Table(spark, path, NOTES, serial="id", monthly_by="time")
    assert table.adopt(str(existing_dir)) == table.adopt(str(existing_dir)) == 2
    for label in ("a", "empty", "b"):
        rows = (
            [] if label == "empty" else [("2024-02-01", label), ("2024-03-01", label)]
        )
        table.append(make_df(spark, "time timestamp_ntz, text string", rows))
    assert [text for _, _, text in collect_sorted(table.read())] == [
        None,
        None,
        "a",
        "a",
        "b",
        "b",
    ]
    assert table.read().select("id").distinct().count() == 6
    assert collect_sorted(table.read(months=[parse_date("2024-01-01")])) == [
        (2**40, parse_ts("2024-01-05"), None)
    ]
    assert sorted(existing_dir.iterdir()) == original_files
    with pytest.raises(ValueError, match="cannot adopt"):
        table.adopt(str(tmp_path))


def test_snapshot_is_reused_until_refreshed(spark, path):
    results = iter([spark.range(1), spark.range(2).toDF("renamed"), spark.range(3)])
    snapshot = Snapshot(spark, path, lambda: next(results))
    assert snapshot.read().count() == snapshot.read().count() == 1
    assert (
        snapshot.refresh().columns
        == snapshot.read(max_age_secs=300).columns
        == ["renamed"]
    )
    assert snapshot.read(max_age_secs=0).count() == 3
    assert len(list(Path(path).glob("batch=*"))) == 3


def test_catalog_view_updates_on_snapshot_refresh(spark, path):
    results = iter([spark.range(1), spark.range(2).toDF("renamed")])
    snapshot = Snapshot(spark, path, lambda: next(results))
    snapshot.publish_as("default.latest_result")
    assert spark.table("latest_result").collect() == [(0,)]
    snapshot.refresh()
    assert collect_sorted(spark.table("latest_result"), "renamed") == [(0,), (1,)]
