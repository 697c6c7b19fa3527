"""JDBC access to relational databases."""

import uuid
from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from cohortline.schemas import TEXT, TIME

JDBC_BATCH_SIZE = 10_000


@dataclass(frozen=True)
class Database:
    """Client for the database at a JDBC ``url``, which must be reachable from all executors.

    ``properties`` are connection properties such as ``user`` and ``password``. Statements use
    ANSI identifier quoting, as PostgreSQL and Derby expect.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8

    @classmethod
    def configured(
        cls, spark: SparkSession, url: str, **overrides: str | None
    ) -> "Database":
        """Create a client with the given ``user`` and ``password``, falling back to ``spark.cohortline.jdbc.*``."""
        keys = ("user", "password")
        credentials = {
            key: overrides.get(key)
            or spark.conf.get(f"spark.cohortline.jdbc.{key}", None)
            for key in keys
        }
        return cls(
            spark, url, {key: value for key, value in credentials.items() if value}
        )

    def query(self, sql: str) -> DataFrame:
        """Run a query in the database and read the result over a single connection."""
        return (
            self.spark.read.format("jdbc")
            .options(**self.properties, url=self.url, query=sql)
            .load()
        )

    def read_table(self, table: str, partition_column: str) -> DataFrame:
        """Read a full table in parallel, range-partitioned on the integer ``partition_column``.

        Spark pushes filters and column selection down to the database. Predicate pushdown is disabled
        for Derby, which ignores trailing spaces in string comparisons.
        """
        lower, upper = self.query(
            f'SELECT MIN("{partition_column}") AS low, MAX("{partition_column}") AS high FROM {table}'
        ).first()
        reader = self.spark.read.option("preferTimestampNTZ", True).option(
            "fetchsize", JDBC_BATCH_SIZE
        )
        reader = reader.option("pushDownPredicate", not self._is_derby)
        partition_args = (
            partition_column,
            lower or 0,
            upper or 0,
            self.max_connections,
        )
        return reader.jdbc(
            self.url, table, *partition_args, properties=dict(self.properties)
        )

    def read_as(self, table: str, schema: StructType) -> DataFrame:
        """Read ``table`` using ``schema``, whose first column must be the integer key.

        Timestamps are transferred as strings to avoid time zone conversion.
        """
        casts_by_type = {TIME: self.time_as_text, TEXT: self.as_text}
        casts_by_column = {
            f'"{column.name}"': casts_by_type.get(column.dataType, str)
            for column in schema
        }
        select_list = ", ".join(
            f"{cast(name)} AS {name}" for name, cast in casts_by_column.items()
        )
        df = self.read_table(
            f"(SELECT {select_list} FROM {table}) AS spelled", schema.names[0]
        )
        return df.select(
            *[F.col(column.name).cast(column.dataType) for column in schema]
        )

    def execute(self, sql: str) -> int:
        """Execute a statement in its own transaction and return the number of affected rows."""
        java = self.spark.sparkContext._jvm.java
        properties = java.util.Properties()
        properties.putAll(dict(self.properties))
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            return connection.createStatement().executeLargeUpdate(sql)

    def append(
        self, rows: DataFrame, table: str, batch_rows: int = JDBC_BATCH_SIZE
    ) -> None:
        """Append rows by column name, creating ``table`` if needed. Task retries may insert duplicates."""
        writer = rows.write.options(
            batchsize=batch_rows, numPartitions=self.max_connections
        )
        writer.jdbc(self.url, table, "append", dict(self.properties))

    def append_once(
        self, rows: DataFrame, table: str, batch_rows: int = JDBC_BATCH_SIZE
    ) -> int:
        """Atomically insert the distinct rows not already in ``table`` and return the number inserted.

        Executors write to a staging table, so task retries are safe, and a single statement then inserts
        into the target. Timestamps are transferred as strings to avoid time zone conversion on any host.
        """
        staging_table = f"{table}_{uuid.uuid4().hex[:12]}"
        time_casts = {
            column.name: F.col(column.name).cast(TEXT)
            for column in rows.schema
            if column.dataType == TIME
        }
        staged_df = rows.withColumns(time_casts)
        self.append(rows.limit(0), table)
        self.append(staged_df.limit(0), staging_table)
        try:
            self.append(
                staged_df.repartition(self.max_connections), staging_table, batch_rows
            )
            column_list = ", ".join(f'"{name}"' for name in rows.columns)
            staging_exprs = ", ".join(
                self._comparable(column, staged=True) for column in rows.schema
            )
            target_exprs = ", ".join(
                self._comparable(column, staged=False) for column in rows.schema
            )
            return self.execute(
                f"INSERT INTO {table} ({column_list}) SELECT * FROM "
                f"(SELECT {staging_exprs} FROM {staging_table} EXCEPT SELECT {target_exprs} FROM {table}) AS fresh"
            )
        finally:
            self.execute(f"DROP TABLE {staging_table}")

    def as_text(self, expression: str) -> str:
        """Return SQL that casts ``expression`` to VARCHAR, since Derby cannot compare or group CLOBs."""
        return (
            f"CAST({expression} AS {'VARCHAR(32672)' if self._is_derby else 'VARCHAR'})"
        )

    def time_as_text(self, expression: str) -> str:
        """Return SQL that formats a timestamp as a string, exactly as stored.

        Derby's built-in cast applies the host's daylight saving rules, so its fields are concatenated manually.
        """
        if not self._is_derby:
            return self.as_text(expression)
        fields = [
            ("YEAR", 4, "-"),
            ("MONTH", 2, "-"),
            ("DAY", 2, " "),
            ("HOUR", 2, ":"),
            ("MINUTE", 2, ":"),
        ]
        padded_fields = [
            f"SUBSTR(CHAR({10**width} + {name}({expression})), 2, {width}) || '{separator}'"
            for name, width, separator in fields
        ]
        seconds = f"SUBSTR(CHAR(CAST(100.0000005 + SECOND({expression}) AS DECIMAL(9, 6))), 2, 9)"
        return " || ".join([*padded_fields, seconds])

    @property
    def _is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    def _comparable(self, column: StructField, staged: bool) -> str:
        name = f'"{column.name}"'
        if column.dataType == TEXT:
            return f"{self.as_text(name)} AS {name}"
        if column.dataType == TIME and staged:
            cast_template = (
                "TIMESTAMP({})" if self._is_derby else "CAST({} AS TIMESTAMP)"
            )
            return f"{cast_template.format(self.as_text(name))} AS {name}"
        return name
