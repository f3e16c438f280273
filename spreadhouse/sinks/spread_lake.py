"""CSV data lake of spreads, partitioned by book, day and hour."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spreadhouse.functions.nulls import all_not_null
from spreadhouse.functions.times import parse_instant, utc_date, utc_hour, utc_minute
from spreadhouse.operators.frames import with_columns_evaluated_once
from spreadhouse.schemas import SPREAD_ROW, TEXT, schema_of
from spreadhouse.session import estimate_heavy_task_count
from spreadhouse.sinks.commits import BatchLedger
from spreadhouse.sinks.csv_dataset import CSV_OPTIONS
from spreadhouse.storage import empty_dataframe, escape_glob, exists, glob_paths

# Ten minutes of one-second observations.
ROWS_PER_FILE = 600

HOURLY_PARTITION_SCHEMA = schema_of(lake_book=TEXT, lake_day=TEXT, lake_hour=TEXT)

_TIMESTAMP_COL = "orderbook_timestamp"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_LAKE_CSV_OPTIONS = {**CSV_OPTIONS, "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSxxx"}


def _pad_two_digits(number: Column) -> Column:
    return F.lpad(number.cast("string"), 2, "0")


def with_lake_partitions(df: DataFrame) -> DataFrame:
    """Add ``lake_book``, ``lake_day``, ``lake_hour`` and ``lake_minute``.

    Time partitions use the order book's UTC event time, so late rows land in the correct partition.
    """
    return df.withColumns(
        {
            "lake_book": F.col("book"),
            "lake_day": F.date_format(utc_date(_TIMESTAMP_COL), "yyyyMMdd"),
            "lake_hour": _pad_two_digits(utc_hour(_TIMESTAMP_COL)),
            "lake_minute": _pad_two_digits(utc_minute(_TIMESTAMP_COL)),
        }
    )


def filter_partitions(
    df: DataFrame,
    *,
    book: str | None = None,
    day: date | None = None,
    hour: int | None = None,
    minute: int | None = None,
) -> DataFrame:
    """Filter by any combination of book, day, hour and minute, pruning all other partitions."""
    partition_filters = {
        "lake_book": book,
        "lake_day": None if day is None else f"{day:%Y%m%d}",
        "lake_hour": None if hour is None else f"{hour:02d}",
        "lake_minute": None if minute is None else f"{minute:02d}",
    }
    for partition_col, value in partition_filters.items():
        if value is not None:
            df = df.filter(F.col(partition_col) == value)
    return df


@dataclass(frozen=True)
class SpreadLake:
    """CSV files with headers, with data schema ``columns`` and Hive-style partitions ``folders``.

    If ``ledger`` is set, ``load_no`` must be a partition column and only accepted loads are read.
    """

    spark: SparkSession
    path: str
    columns: StructType = field(default_factory=lambda: SPREAD_ROW)
    folders: StructType = field(default_factory=lambda: HOURLY_PARTITION_SCHEMA)
    ledger: BatchLedger | None = None

    @property
    def _schema(self) -> StructType:
        return StructType([*self.columns, *self.folders])

    def _filed(self, df: DataFrame) -> DataFrame:
        return with_lake_partitions(df).select(*self._schema.names)

    def _writer(self, clustered_df: DataFrame) -> DataFrameWriter:
        sorted_df = clustered_df.sortWithinPartitions(
            *self.folders.names, _TIMESTAMP_COL
        )
        return sorted_df.write.options(**_LAKE_CSV_OPTIONS).partitionBy(
            *self.folders.names
        )

    def _scan(self, data_schema: StructType, **options: object) -> DataFrame:
        schema = StructType([*data_schema, *self.folders])
        if not exists(self.spark, self.path):
            return empty_dataframe(self.spark, schema.add("file_path", TEXT))
        csv_df = (
            self.spark.read.schema(schema)
            .options(**_LAKE_CSV_OPTIONS | options)
            .csv(self.path)
        )
        df = csv_df.withColumn("file_path", F.col("_metadata.file_path"))
        if self.ledger is not None:
            df = df.filter(self.ledger.is_accepted(F.col("load_no")))
        # Empty strings are read back as null in both data and partition columns.
        return df.fillna({"book": "", "lake_book": ""})

    def read(self) -> DataFrame:
        """Read all rows with their partition columns, failing on malformed records.

        Use :func:`filter_partitions` to prune partitions.
        """
        return self._scan(self.columns).drop("file_path")

    def records(self) -> DataFrame:
        """Read all records for auditing and compaction, without failing on malformed ones.

        Returns the data and partition columns plus ``file_path``, ``line_text`` and ``kind``
        (``row``, ``header`` or ``unreadable``).
        """
        col_names = self.columns.names
        raw_schema = schema_of(**dict.fromkeys([*col_names, "misshapen"], TEXT))
        raw_df = self._scan(
            raw_schema,
            header=False,
            mode="PERMISSIVE",
            columnNameOfCorruptRecord="misshapen",
        ).withColumn("line_text", F.coalesce("misshapen", F.concat_ws(",", *col_names)))
        parsed_cols = {
            name: F.col(name).try_cast(self.columns[name].dataType)
            for name in col_names
        }
        parsed_cols[_TIMESTAMP_COL] = parse_instant(
            F.col(_TIMESTAMP_COL), allow_space=True
        )
        row_struct = F.struct(*(expr.alias(name) for name, expr in parsed_cols.items()))
        parsed_df = (
            with_columns_evaluated_once(raw_df, row=row_struct)
            .drop(*col_names)
            .select("*", "row.*")
        )
        kind = (
            F.when(all_not_null(*col_names) & F.col("misshapen").isNull(), "row")
            .when(F.col("line_text") == ",".join(col_names), "header")
            .otherwise("unreadable")
        )
        return parsed_df.withColumn("kind", kind).drop("row", "misshapen")

    def filled_folders(self, lake_days: Sequence[str]) -> DataFrame:
        """Return each file's partition values, listing only ``lake_days`` and opening no files."""
        pattern = (
            f"{escape_glob(self.path)}/lake_book=*/lake_day={{{','.join(lake_days)}}}"
        )
        day_paths = glob_paths(self.spark, pattern)
        if not day_paths:
            return empty_dataframe(self.spark, self.folders)
        reader = self.spark.read.format("binaryFile").option("basePath", self.path)
        files_df = reader.schema(f"{_BINARY_FILE_SCHEMA}, {self.folders.toDDL()}").load(
            day_paths
        )
        return files_df.select(*self.folders.names).fillna({"lake_book": ""})

    def append(self, df: DataFrame, rows_per_file: int = ROWS_PER_FILE) -> None:
        """Append files of at most ``rows_per_file`` rows, splitting large partitions across tasks.

        ``df`` should be materialized: it is read twice, first to sample the range boundaries.
        """
        lake_df = self._filed(df).withColumn("_origin", F.spark_partition_id())
        range_cols = [*self.folders.names, _TIMESTAMP_COL, "_origin"]
        repartitioned_df = lake_df.repartitionByRange(
            estimate_heavy_task_count(df), *range_cols
        )
        writer = self._writer(repartitioned_df.drop("_origin"))
        writer.mode("append").option("maxRecordsPerFile", rows_per_file).csv(self.path)

    def put_files(self, df: DataFrame, *, replace: bool) -> None:
        """Write one file per affected partition, overwriting if ``replace`` and appending otherwise.

        Use only for partitions with a bounded number of rows.
        """
        repartitioned_df = self._filed(df).repartition(
            estimate_heavy_task_count(df), *self.folders.names
        )
        writer = self._writer(repartitioned_df).mode(
            "overwrite" if replace else "append"
        )
        writer.option("partitionOverwriteMode", "dynamic").csv(self.path)
