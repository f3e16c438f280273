"""Read from and write to a relational database over JDBC."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from spreadhouse.session import runs_in_one_process

# Spark config prefix for the database connection: ``url`` and any other Spark JDBC option.
SETTINGS_PREFIX = "spark.spreadhouse.jdbc."


@dataclass(frozen=True)
class Database:
    """A JDBC URL, additional Spark JDBC options and a per-job limit on concurrent connections.

    ``quote`` is the database's identifier quote character.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    quote: str = '"'

    @classmethod
    def from_session(cls, spark: SparkSession) -> Database:
        """Create a ``Database`` from the Spark session config.

        In local mode, falls back to a new embedded in-memory database if no URL is configured.
        """
        options = {
            name.removeprefix(SETTINGS_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTINGS_PREFIX)
        }
        if "url" in options:
            return cls(options.pop("url"), options)
        if not runs_in_one_process(spark):
            raise RuntimeError(
                f"set {SETTINGS_PREFIX}url to a database that executors can reach"
            )
        # Prevent embedded Derby from leaving a log file in the working directory.
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(f"jdbc:derby:memory:db{uuid.uuid4().hex};create=true")

    def _reader(self, spark: SparkSession, query: str) -> DataFrameReader:
        options = {"url": self.url, "fetchsize": "10000", **self.options}
        return spark.read.format("jdbc").options(
            **options, dbtable=f"({query}) selected"
        )

    def read(
        self, spark: SparkSession, query: str, *, partition_col: str | None = None
    ) -> DataFrame:
        """Read a SQL query, optionally in parallel ranges of the integer column ``partition_col``."""
        reader = self._reader(spark, query)
        if partition_col is None:
            return reader.load()
        min_value, max_value = self.bounds(spark, query, partition_col)
        return reader.options(
            partitionColumn=partition_col,
            lowerBound=min_value,
            upperBound=max_value + 1,
            numPartitions=self.connections,
        ).load()

    def bounds(self, spark: SparkSession, query: str, column: str) -> tuple[int, int]:
        """Return the min and max of a query's integer column, or ``(0, 0)`` if it has no rows."""
        quoted_col = f"{self.quote}{column}{self.quote}"
        bounds_query = f"SELECT MIN({quoted_col}) AS lowest, MAX({quoted_col}) AS highest FROM ({query}) bounded"
        min_value, max_value = self._reader(spark, bounds_query).load().first()
        return min_value or 0, max_value or 0

    def write(
        self, df: DataFrame, table: str, *, replace: bool, column_types: str = ""
    ) -> None:
        """Overwrite or append to a table, creating it if it does not exist.

        Each task commits its own transaction, so a task retried after committing writes duplicate
        rows. ``column_types`` overrides Spark's default type mapping, e.g. ``"name VARCHAR(50)"``.
        """
        options = {
            "url": self.url,
            "dbtable": table,
            "batchsize": "10000",
            **self.options,
        }
        if column_types:
            options["createTableColumnTypes"] = column_types
        writer = (
            df.repartition(self.connections).write.format("jdbc").options(**options)
        )
        writer.mode("overwrite" if replace else "append").save()
