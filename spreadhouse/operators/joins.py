"""Lookup joins that handle data skew by broadcasting the lookup table or salting hot keys."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadhouse.session import estimate_size_bytes, get_shuffle_partitions
from spreadhouse.storage import materialize

SALT_COL = "_salt"

_BITMAP_WORDS = 1 << 22
_SAMPLE_FRACTION = 0.01
_SALT_BUCKETS_PER_TASK = 8
_MIN_SAMPLED_BUCKET_ROWS = 5


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    likely_small: bool = False,
    broadcast: bool = True,
    together: Sequence[str] = (),
) -> DataFrame:
    """Join ``df`` to a ``lookup_df`` with few rows per key; ``how`` must be inner or a left join.

    A lookup table within the session's broadcast threshold is broadcast. Otherwise a shuffle join
    is used, with hot keys salted across tasks and their lookup rows replicated for each salt value.

    Spark overestimates the size of a large input after filtering or aggregation. For such a lookup
    table, pass ``likely_small`` to materialize and measure it before ``df`` is shuffled.
    Spark underestimates tables with very long values; pass ``broadcast=False`` for those.
    Filter ``df`` before calling: salting blocks predicate pushdown.

    Hot-key rows with equal values in the ``together`` columns are co-located in one task. With
    ``together``, a salted result keeps ``SALT_COL``; add it to the grouping keys to avoid another
    shuffle.
    """
    join_keys = list(on)
    if likely_small and not fits_broadcast(lookup_df):
        lookup_df = materialize(lookup_df)
    if not broadcast:
        lookup_df = lookup_df.hint("merge")
    elif fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), join_keys, how)

    salt_counts = _estimate_salt_counts(df, join_keys)
    if not salt_counts:
        return df.join(lookup_df, join_keys, how)

    key_hash = F.xxhash64(*join_keys)
    hot_key_hashes = F.lit(list(salt_counts)).cast("array<bigint>")
    hot_key_salt_count = F.map_from_arrays(
        hot_key_hashes, F.lit(list(salt_counts.values()))
    )[key_hash]
    salt_count = F.when(key_hash.isin(list(salt_counts)), hot_key_salt_count).otherwise(
        1
    )
    # Salting by input partition ID spreads even identical rows and is stable across task retries.
    salt_source = F.xxhash64(*together) if together else F.spark_partition_id()
    salted_df = df.withColumn(SALT_COL, F.pmod(salt_source, salt_count).cast("int"))
    replicated_df = lookup_df.withColumn(
        SALT_COL, F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    joined_df = salted_df.join(replicated_df, [*join_keys, SALT_COL], how)
    return joined_df if together else joined_df.drop(SALT_COL)


def split_join_candidates(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into possible matches in ``lookup_df`` and non-matches.

    Only the possible matches need to be joined, which avoids shuffling most text data. Lookup keys
    are hashed into a bitmap (a single-hash Bloom filter) of at most 32 MB. Billions of keys
    saturate it, making every row a candidate.
    """
    key_hash = F.xxhash64(*on)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(_BITMAP_WORDS))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap_df = lookup_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    probed_df = df.withColumn("_word", word_index).join(
        F.broadcast(bitmap_df), "_word", "left"
    )
    may_match = F.coalesce(F.col("_bits").bitwiseAND(bit_mask) != 0, F.lit(False))
    return tuple(
        probed_df.filter(predicate).drop("_word", "_bits")
        for predicate in (may_match, ~may_match)
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the session's broadcast threshold."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(df) <= max(sql_conf.autoBroadcastJoinThreshold(), 0)


def _estimate_salt_counts(df: DataFrame, join_keys: list[str]) -> dict[int, int]:
    """Map each hot key's hash to its number of salt buckets, estimated from a sample.

    A bucket is a fraction of the average partition size, which bounds both the number of hot keys
    and the replication of lookup rows. Estimation errors affect load balance, not correctness.
    """
    num_buckets = _SALT_BUCKETS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    sample_df = df.select(F.xxhash64(*join_keys).alias("key_hash")).sample(
        _SAMPLE_FRACTION, seed=1
    )
    key_counts = dict(
        sample_df.rollup("key_hash")
        .count()
        .orderBy(F.desc("count"))
        .take(num_buckets + 1)
    )
    bucket_size = max(key_counts.pop(None, 0) / num_buckets, _MIN_SAMPLED_BUCKET_ROWS)
    return {
        key_hash: math.ceil(n / bucket_size)
        for key_hash, n in key_counts.items()
        if n > bucket_size
    }
