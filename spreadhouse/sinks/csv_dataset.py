"""Read and write CSV datasets with headers, using one dialect that round-trips losslessly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType

# Quotes are escaped by doubling, backslashes are literal, and whitespace is preserved. Timestamps
# are in UTC with microsecond precision, e.g. 2022-05-23 07:05:00.250000+0000.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSxx",
    "mode": "FAILFAST",
}

# Fields may contain newlines, so files are not splittable on read and their size must be capped.
_ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, root: str, name: str) -> None:
    """Overwrite the dataset ``name`` under ``root``, leaving the rest of ``root`` untouched.

    Decimals are written at full scale, never in scientific notation.
    """
    decimal_casts = {
        field.name: F.col(field.name).try_cast("string")
        for field in df.schema
        if isinstance(field.dataType, DecimalType)
    }
    # Quote single-column output; otherwise a null or blank value is an empty line that readers skip.
    options = {
        **CSV_OPTIONS,
        "quoteAll": len(df.columns) == 1,
        "maxRecordsPerFile": _ROWS_PER_FILE,
    }
    writer = df.withColumns(decimal_casts).write.options(**options)
    writer.mode("overwrite").csv(f"{root}/{name}")


def read_csv(
    spark: SparkSession, root: str, name: str, schema: StructType
) -> DataFrame:
    """Read a dataset written by :func:`write_csv`.

    Empty fields are read as null, and malformed records raise an error.
    """
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(f"{root}/{name}")
