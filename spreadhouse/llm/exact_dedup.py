"""Exact text deduplication by most-significant-digit radix partitioning.

All rows start in one group. Each pass splits the unresolved groups by their next chunk of bytes, and
a group is resolved once it has a single row or its text is exhausted. Rows in the same final group
have matched byte for byte, so the result does not rely on hashes.

The first radix digit is a text's length and prefix, which resolves nearly all unique texts without
shuffling them. Only the remaining rows are shuffled, and the chunk size grows quickly, so even long
duplicates take few passes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadhouse.llm.rows import lower_ascii, null_to_empty, stored
from spreadhouse.operators.frames import union_all
from spreadhouse.operators.joins import lookup_join, split_join_candidates

_FIRST_CHUNK_BYTES = 64
_CHUNK_GROWTH_FACTOR = 64
_MAX_CHUNK_BYTES = 4 << 20

_RESULT_COLS = ("keep_id", "group_size", "kept")


def mark_exact_duplicates(docs: DataFrame, *, ignore_case: bool = True) -> DataFrame:
    """Add the deduplication columns ``keep_id``, ``group_size`` and ``kept`` to every row.

    Texts are compared byte for byte, after ASCII lowercasing if ``ignore_case``; they may have any
    length, and null is treated as empty. Exactly one row per duplicate group is kept: the one with
    the largest ``doc_id``, which is the group's ``keep_id``. A null id ranks lowest, and only one
    of any tied or identical rows is kept. Input columns named like the result columns are replaced,
    all others pass through, and empty input returns an empty DataFrame.
    """
    passthrough_names = [
        name for name in docs.columns if name.lower() not in _RESULT_COLS
    ]
    passthrough_cols = [F.col("row")[name].alias(name) for name in passthrough_names]
    unique, candidates = (
        df.select(*passthrough_cols, *_RESULT_COLS)
        for df in _group_duplicates(docs, ignore_case)
    )
    return unique.union(candidates)


def drop_exact_duplicates(docs: DataFrame, *, ignore_case: bool = True) -> DataFrame:
    """Return the rows that :func:`mark_exact_duplicates` keeps, with all columns unchanged."""
    unique, candidates = _group_duplicates(docs, ignore_case)
    return unique.select("row.*").union(candidates.filter("kept").select("row.*"))


def _group_duplicates(
    docs: DataFrame, ignore_case: bool
) -> tuple[DataFrame, DataFrame]:
    """Return prefix-unique rows and duplicate candidates as a ``row`` struct and result columns."""

    def to_comparable_bytes(text: Column) -> Column:
        return (lower_ascii(text) if ignore_case else text).cast("binary")

    prefix_unique, candidates = _split_by_prefix_uniqueness(docs, to_comparable_bytes)
    unresolved = candidates.select(
        F.struct("row.doc_id", "row_no").alias("rank"),
        F.col("length").alias("group"),
        to_comparable_bytes(null_to_empty("row.text")).alias("rest"),
    )

    is_resolved = (F.col("group_size") == 1) | F.col("ended")
    resolved_dfs, chunk_bytes = [], _FIRST_CHUNK_BYTES
    while not resolved_dfs or not unresolved.isEmpty():
        chunk_bytes = min(chunk_bytes * _CHUNK_GROWTH_FACTOR, _MAX_CHUNK_BYTES)
        refined = stored(_refine_groups(unresolved, chunk_bytes))
        resolved_dfs.append(refined.filter(is_resolved))
        unresolved = refined.filter(~is_resolved).select(
            "rank", F.col("top.row_no").alias("group"), "rest"
        )

    dedup_results = union_all(resolved_dfs).select(
        "rank.row_no",
        F.col("top.doc_id").alias("keep_id"),
        "group_size",
        (F.col("rank.row_no") == F.col("top.row_no")).alias("kept"),
    )
    unique = prefix_unique.select(
        "row",
        F.col("row.doc_id").alias("keep_id"),
        F.lit(1).cast("bigint").alias("group_size"),
        F.lit(True).alias("kept"),
    )
    return unique, candidates.join(dedup_results, "row_no")


def _split_by_prefix_uniqueness(
    docs: DataFrame, to_comparable_bytes: Callable[[Column], Column]
) -> tuple[DataFrame, DataFrame]:
    """Split into rows proven unique by length and prefix, and candidates with a ``row_no``.

    The next pass rereads the candidates from their first byte, which is cheaper than a join.
    """
    text = null_to_empty("text")
    prefix = to_comparable_bytes(F.substring(text, 1, _FIRST_CHUNK_BYTES))
    keyed = docs.select(
        F.struct("*").alias("row"),
        F.octet_length(text).alias("length"),
        F.substring(prefix, 1, _FIRST_CHUNK_BYTES).alias("digit"),
    )
    key_cols = ["length", "digit"]
    duplicate_keys = keyed.groupBy(*key_cols).count().filter(F.col("count") > 1)
    candidates, prefix_unique = split_join_candidates(
        keyed, stored(duplicate_keys), key_cols
    )
    return prefix_unique, stored(
        candidates.withColumn("row_no", F.monotonically_increasing_id())
    )


def _refine_groups(unresolved: DataFrame, chunk_bytes: int) -> DataFrame:
    """Split groups by their next ``chunk_bytes`` bytes, adding each new group's size and top rank.

    Sizes are pre-aggregated before the shuffle and attached with a salted join, so no single task
    has to process an entire group.
    """
    keyed = unresolved.select(
        "rank",
        "group",
        F.substring("rest", 1, chunk_bytes).alias("digit"),
        F.substr("rest", F.lit(chunk_bytes + 1)).alias("rest"),
    )
    group_stats = keyed.groupBy("group", "digit").agg(
        F.count("*").alias("group_size"), F.max("rank").alias("top")
    )
    return lookup_join(keyed, group_stats, ["group", "digit"], broadcast=False).select(
        "rank",
        "top",
        "group_size",
        (F.length("rest") == 0).alias("ended"),
        F.when(F.col("group_size") > 1, F.col("rest")).alias("rest"),
    )
