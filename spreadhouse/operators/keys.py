"""Gapless surrogate keys without a global sort."""

from __future__ import annotations

from itertools import accumulate, chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadhouse.operators.joins import lookup_join
from spreadhouse.storage import materialize

_MAX_INLINE_FILES = 64


def assign_keys(
    rows: DataFrame,
    key: str,
    *,
    after: int = 0,
    only: str | None = None,
    compression: str | None = None,
) -> DataFrame:
    """Add surrogate keys ``after + 1``, ``after + 2``, ... as column ``key``, in arbitrary order.

    ``only`` names a boolean column; rows where it is false get a null key without leaving a gap.

    The rows are materialized to shared storage, and each key is the row's index within its file,
    offset by the row counts of the preceding files. This needs no shuffle and is deterministic
    across task retries. Only one count per file is collected to the driver.
    """
    needs_key = F.col(only) if only else F.lit(True)
    materialized = materialize(
        rows, partition_by=[only] if only else [], compression=compression
    ).select(
        "*",
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.row_index").alias("_place"),
    )
    row_counts = dict(
        sorted(materialized.filter(needs_key).groupBy("_file").count().collect())
    )
    first_keys = dict(
        zip(row_counts, accumulate(row_counts.values(), initial=after + 1))
    )
    surrogate_key = F.when(needs_key, F.col("_first_key") + F.col("_place"))
    return _with_first_keys(materialized, first_keys).select(
        surrogate_key.alias(key), *rows.columns
    )


def _with_first_keys(df: DataFrame, first_keys: dict[str, int]) -> DataFrame:
    # Prefer a map literal: a join inflates the size estimate and prevents broadcasting a small result.
    if len(first_keys) <= _MAX_INLINE_FILES:
        first_key_map = F.create_map(*map(F.lit, chain(*first_keys.items()))).cast(
            "map<string,bigint>"
        )
        return df.withColumn("_first_key", first_key_map[F.col("_file")])
    lookup_table = pa.table(
        {"_file": list(first_keys), "_first_key": list(first_keys.values())}
    )
    return lookup_join(
        df, df.sparkSession.createDataFrame(lookup_table), ["_file"], "left"
    )
