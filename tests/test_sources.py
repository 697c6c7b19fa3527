"""Tests for input files, CSV exports, JDBC databases and the checkpoint directory."""

import gzip
import uuid
from pathlib import Path
from types import SimpleNamespace

import pytest

from cohortline import schemas, session
from cohortline.schemas import DAY, INT, LONG, MONEY, TEXT, TIME
from cohortline.sources.database import Database
from cohortline.sources.exports import read_export, write_export
from cohortline.sources.inputs import InputFiles
from tests.helpers import make_df, parse_date, collect_sorted, write_text

EXPECTED_SCHEMA = schemas.columns(name=TEXT, size=INT)


def test_reads_each_csv_with_its_own_header(spark, tmp_path):
    write_text(tmp_path / "plain.csv", "name,size", "a,1", '" b, ""c""",x')
    write_text(tmp_path / "turned [2].csv", 'NAME,size,a.b,"name",name', "no,2,no,d,no")
    write_text(tmp_path / "marked.csv", "\N{BYTE ORDER MARK}name\r", "e\r")
    write_text(tmp_path / "empty.csv")
    write_text(tmp_path / "_hidden.csv", "name", "no")
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"size,name\n3,f\n"))
    df = InputFiles(spark, f"{tmp_path}/*.csv*").read(
        EXPECTED_SCHEMA, optional=["size"]
    )
    assert collect_sorted(df) == [
        (' b, "c"', None),
        ("a", 1),
        ("d", 2),
        ("e", None),
        ("f", 3),
    ]


def test_missing_files_and_columns_raise(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        InputFiles(spark, f"{tmp_path}/*.csv").read(EXPECTED_SCHEMA)
    with pytest.raises(ValueError, match="missing: size"):
        InputFiles(spark, write_text(tmp_path / "a.csv", "name,Size")).read(
            EXPECTED_SCHEMA
        )


def test_position_preserves_row_order_across_partitions(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "200")
    write_text(tmp_path / "a.csv", "name,size", *[f"x,{i}" for i in range(100)])
    write_text(tmp_path / "b.csv", "size,name", *[f"{i},x" for i in range(100, 400)])
    df = InputFiles(spark, str(tmp_path)).read(EXPECTED_SCHEMA, extras=["position"])
    assert df.rdd.getNumPartitions() > 5
    assert [row.size for row in df.orderBy("position").collect()] == list(range(400))


def test_reads_partitioned_parquet(spark, tmp_path):
    schema = schemas.columns(name=TEXT, delivered_on=DAY)
    make_df(spark, schema, [("a", "2024-01-02")]).write.partitionBy(
        "delivered_on"
    ).parquet(f"{tmp_path}/log")
    assert collect_sorted(InputFiles(spark, f"{tmp_path}/log").read(schema)) == [
        ("a", parse_date("2024-01-02"))
    ]
    selected_files = InputFiles(
        spark, f"{tmp_path}/log", only=InputFiles(spark, f"{tmp_path}/log").files
    )
    make_df(spark, schema, [("b", "2024-01-03")]).write.partitionBy(
        "delivered_on"
    ).parquet(f"{tmp_path}/log", "append")
    assert collect_sorted(selected_files.read(schema)) == [
        ("a", parse_date("2024-01-02"))
    ]


def test_export_round_trip_is_lossless(spark, tmp_path):
    schema = schemas.columns(text=TEXT, time=TIME, price=MONEY)
    text_values = [
        " a, b ",
        '"',
        "",
        None,
        "two\nlines",
        "back\\slash",
        "店頭",
        "#1",
        "NA",
        "null",
    ]
    df = make_df(
        spark,
        schema,
        [(text, "2024-03-10 02:30:00.000001", "-0.10") for text in text_values],
    )
    assert write_export(df, str(tmp_path)) == len(text_values)
    assert collect_sorted(read_export(spark, str(tmp_path), schema)) == collect_sorted(
        df
    )


def test_export_preserves_order_and_overwrites_previous_export(
    spark, tmp_path, configure
):
    configure("spark.sql.adaptive.enabled", "false")
    write_export(spark.range(500, 600), str(tmp_path))
    write_export(spark.range(100).orderBy("id", ascending=False), str(tmp_path))
    parts = [file.read_text().splitlines() for file in sorted(tmp_path.glob("*.csv"))]
    assert len(parts) > 1 and {part[0] for part in parts} == {"id"}
    assert [int(line) for part in parts for line in part[1:]] == list(range(99, -1, -1))


def test_export_refuses_to_overwrite_unrelated_data(spark, tmp_path):
    existing_file = write_text(tmp_path / "members.csv", "msno")
    spark.range(1).write.parquet(f"{tmp_path}/table")
    for path in (str(tmp_path), existing_file, f"{tmp_path}/table"):
        with pytest.raises(FileExistsError, match="not an earlier export"):
            write_export(spark.range(1), path)
    assert Path(existing_file).exists()


@pytest.fixture
def machine_in_new_york(spark):
    timezone_class = spark.sparkContext._jvm.java.util.TimeZone
    original_timezone = timezone_class.getDefault()
    timezone_class.setDefault(timezone_class.getTimeZone("America/New_York"))
    yield
    timezone_class.setDefault(original_timezone)


def test_database_append_deduplicates_without_timezone_shift(
    spark, machine_in_new_york
):
    database = Database(spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")
    schema = schemas.columns(id=LONG, time=TIME, text=TEXT)
    first = (2**40, "2024-02-01 00:00:00", None)
    second = (1, "2024-03-10 02:30:59.999999", "it's 店頭")
    assert (
        database.append_once(
            make_df(spark, schema, [first, first]), "notes", batch_rows=1
        )
        == 1
    )
    assert (
        database.append_once(
            make_df(spark, schema, [first, second]).select("text", "id", "time"),
            "notes",
        )
        == 1
    )
    time_expr = database.time_as_text('"time"')
    stored_df = database.query(f'SELECT "id", {time_expr} AS t, "text" FROM notes')
    assert collect_sorted(stored_df) == [
        second,
        (2**40, "2024-02-01 00:00:00.000000", None),
    ]
    assert collect_sorted(
        database.query("SELECT tablename FROM sys.systables WHERE tabletype = 'T'")
    ) == [("NOTES",)]


def make_fake_session(master, checkpoint_dir):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        sparkContext=context, conf={session.CHECKPOINT_SETTING: checkpoint_dir}
    )


def test_cluster_requires_checkpoint_dir():
    assert session.new_scratch_path(
        make_fake_session("yarn", "hdfs:///shared/"), "job"
    ).startswith("hdfs:///shared/job-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_checkpoint_dir(make_fake_session("yarn", None))
