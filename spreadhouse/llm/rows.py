"""Column expressions and DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadhouse.operators.joins import lookup_join, split_join_candidates
from spreadhouse.storage import materialize

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    # `translate` works character by character, so use the much faster `lower` for pure ASCII.
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to bigint."""
    return F.col("doc_id").cast("bigint").alias("doc_id")


def document_key() -> Column:
    """Return a composite key that identifies documents even when ids are null or duplicated.

    The key sorts by id, nulls last. Rows with the same id and text count as the same document.
    """
    return F.struct(
        F.col("doc_id").isNull().alias("lacks_id"),
        doc_id(),
        F.xxhash64("text").alias("text_hash"),
    )


def exclude_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``keys`` on :func:`document_key`, preserving the columns."""
    keyed_df = docs.select(F.struct("*").alias("row"), document_key().alias("key"))
    keys = stored(keys.select("key"))
    candidates, unmatched_df = split_join_candidates(keyed_df, keys, ["key"])
    return unmatched_df.unionByName(
        lookup_join(candidates, keys, ["key"], "left_anti")
    ).select("row.*")


def stored(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize ``df`` to a scratch table on shared storage and clean up its shuffle files.

    Spark otherwise keeps shuffle files until the next garbage collection, so a multi-step job
    would hold several copies of the corpus on the executors' disks.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_KEY)
    conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        return materialize(df, partition_by)
    finally:
        conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)
