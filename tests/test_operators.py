"""Generic operators match Python reference implementations and stay balanced under data skew."""

import random
import statistics
from collections import Counter
from datetime import timedelta
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import HealthCheck, given
from hypothesis import settings as search_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spreadhouse.operators.components import connected_components
from spreadhouse.operators.joins import lookup_join
from spreadhouse.operators.keys import assign_keys
from spreadhouse.operators.moments import trailing_moments
from spreadhouse.operators.quantiles import exact_quantiles
from spreadhouse.operators.series import Series
from spreadhouse.operators.smoothing import exponential_average
from spreadhouse.operators.temporal import asof_join, trailing_sums
from tests.support import (
    at,
    collect_multiset,
    create_df,
    get_physical_plan,
    settings,
    collect_tuples,
)

START = at("2022-05-22T23:55")
NO_AQE_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


def get_max_partition_fraction(df):
    partition_id = F.spark_partition_id().alias("task")
    # Reference every column so the optimizer cannot prune the operation under test.
    by_partition = df.select(
        partition_id, F.hash(*df.columns).alias("content")
    ).groupBy("task")
    counts = [
        row[1] for row in by_partition.agg(F.count("*"), F.max("content")).collect()
    ]
    return max(counts) / sum(counts)


def generate_timestamped_rows(seed, count):
    rng = random.Random(seed)
    return [
        (
            rng.choice(["hot", "hot", "a", "b", None]),
            rng.choice([None, *[START + timedelta(seconds=rng.randrange(60))] * 9]),
            rng.randrange(-5, 50),
        )
        for _ in range(count)
    ]


@search_settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["a", "a", "b", "", None]),
            st.none() | st.integers(-40, 40),
            st.none() | st.integers(-9, 9),
        ),
        min_size=12,
        max_size=80,
        unique_by=lambda row: row[:2],
    )
)
def test_series_aggregates_match_python_reference(spark, cluster_like, rows):
    value = F.col("value")
    series = Series.of(
        spark.createDataFrame(rows, "k string, t int, value int"), ["k"], ["t"]
    )
    actual = (
        series.up_to(total=(F.sum, value))
        .before(high=(F.max, value))
        .after(low=(F.min, value))
    )

    def get_non_null_values(group):
        return [row[2] for row in group if row[2] is not None]

    expected = Counter()
    for key in {row[0] for row in rows}:
        group = sorted(
            (r for r in rows if r[0] == key), key=lambda r: (r[1] is not None, r[1])
        )
        for index, row in enumerate(group):
            prefix = get_non_null_values(group[: index + 1])
            preceding_max = max(get_non_null_values(group[:index]), default=None)
            following_min = min(get_non_null_values(group[index + 1 :]), default=None)
            expected[
                (*row, sum(prefix) if prefix else None, preceding_max, following_min)
            ] += 1
    assert collect_multiset(actual.rows) == expected


def test_series_distributes_identical_rows_across_partitions(spark, cluster_like):
    skewed_df = spark.range(20_000).select(
        F.lit("hot").alias("k"), F.lit(START).alias("t")
    )
    with settings(spark, NO_AQE_CONF):
        numbered_df = Series.of(skewed_df, ["k"], ["t"]).numbered("n").rows
        assert get_max_partition_fraction(numbered_df) < 0.2
        assert sorted(n for (n,) in collect_tuples(numbered_df, "n")) == list(
            range(1, 20_001)
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_salts_hot_key_and_matches_plain_join(spark, cluster_like, how):
    row_id = F.col("id")
    join_key = (
        F.when(row_id % 3 == 0, 8).when(row_id % 100 > 1, row_id % 500).alias("k")
    )
    skewed_df = spark.range(0, 24_000, 1, 16).select(join_key)
    lookup_df = spark.range(0, 500, 2).select(
        row_id.alias("k"), (-row_id).alias("found")
    )
    with settings(spark, NO_AQE_CONF):
        joined_df = lookup_join(skewed_df, lookup_df, ["k"], how)
        assert "Broadcast" not in get_physical_plan(joined_df)
        assert get_max_partition_fraction(joined_df) < 0.25
        assert collect_multiset(joined_df) == collect_multiset(
            skewed_df.join(lookup_df, "k", how)
        )


def test_lookup_join_broadcasts_table_below_threshold(spark):
    joined_df = lookup_join(spark.range(10**9), spark.range(10), ["id"], "left")
    assert "BroadcastHashJoin" in get_physical_plan(joined_df)


@pytest.mark.parametrize("files", [7, 70])
def test_surrogate_keys_are_contiguous_stable_and_skip_excluded_rows(
    spark, both_plan_sizes, files
):
    df = spark.range(0, 1_000, 1, files).withColumn("wanted", F.col("id") % 4 > 0)
    keyed_df = assign_keys(df, "sk", after=40, only="wanted")
    actual = collect_tuples(keyed_df)
    assert sorted(sk for sk, _, needs_key in actual if needs_key) == list(
        range(41, 791)
    )
    assert [sk for sk, _, needs_key in actual if not needs_key] == [None] * 250
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        assert collect_multiset(keyed_df.select("*")) == Counter(actual)


def test_surrogate_keys_can_exceed_int32_range(spark):
    keyed_df = assign_keys(spark.range(0, 4, 1, 2), "sk", after=2**31 - 2)
    assert sorted(collect_tuples(keyed_df, "sk")) == [
        (2**31 + offset,) for offset in (-1, 0, 1, 2)
    ]


def test_asof_join_and_trailing_sums_match_python_reference(spark, both_plan_sizes):
    schema = "k string, t timestamp, value int"
    probes = generate_timestamped_rows(1, 120)
    history = generate_timestamped_rows(2, 90)
    probe_df = spark.createDataFrame(probes, schema).drop("value")
    history_df = spark.createDataFrame(history, schema)
    window_duration = timedelta(seconds=7)

    def find_matches(key, time, lookback):
        candidates = (
            row for row in history if None not in (key, time, row[1]) and row[0] == key
        )
        return [row for row in candidates if time - lookback <= row[1] <= time]

    joined_df = asof_join(
        probe_df, history_df, ["k"], "t", newest=F.struct("t", "value")
    )
    assert collect_multiset(joined_df, "k", "t", "newest.value") == Counter(
        (k, t, max(find_matches(k, t, timedelta(days=1)), default=[None])[-1])
        for k, t, _ in probes
    )
    sums_df = trailing_sums(
        probe_df, history_df, ["k"], "t", window_duration, total=F.col("value")
    ).fillna(0)
    assert collect_multiset(sums_df) == Counter(
        (k, t, sum(row[2] for row in find_matches(k, t, window_duration)))
        for k, t, _ in probes
    )


def test_trailing_moments_are_numerically_stable_after_large_outlier(
    spark, both_plan_sizes
):
    rng = random.Random(3)
    rows = [(START, -1e9)] + [
        (
            START + timedelta(seconds=rng.randrange(1, 400) / 2),
            0.05 + rng.randrange(5) * 1e-9,
        )
        for _ in range(400)
    ]
    window_duration = timedelta(seconds=30)
    df = spark.createDataFrame(rows, "t timestamp, value double")
    actual = collect_tuples(trailing_moments(df, df, [], "t", "value", window_duration))
    assert Counter(row[:2] for row in actual) == Counter(rows)
    for window_end, _, stats in actual:
        values = [
            value
            for ts, value in rows
            if window_end - window_duration <= ts < window_end
        ]
        assert stats["count"] == len(values)
        if len(set(values)) > 1:
            assert (stats.lowest, stats.highest) == (min(values), max(values))
            assert stats.mean == pytest.approx(
                statistics.mean(values), rel=1e-12, abs=0
            )
            assert stats.stddev == pytest.approx(
                statistics.stdev(values), rel=1e-6, abs=0
            )


def test_exact_quantiles_match_numpy(spark, both_plan_sizes):
    rows = [
        (key, float(value)) for key, _, value in generate_timestamped_rows(4, 300)
    ] + [("single", 2.0)]
    df = spark.createDataFrame([*rows, ("a", None)], "k string, value double")
    quantiles_df = exact_quantiles(
        df, ["k"], "value", least=0.0, middle=0.5, tail=0.95, most=1.0
    )
    results = {key: quantiles for key, *quantiles in collect_tuples(quantiles_df)}
    assert results.keys() == {key for key, _ in rows}
    for key, quantiles in results.items():
        values = [value for row_key, value in rows if row_key == key]
        assert quantiles == pytest.approx(np.quantile(values, [0, 0.5, 0.95, 1]))


@pytest.mark.parametrize(("alpha", "length"), [(0.05, 15_000), (0.9, 700)])
def test_exponential_average_matches_recurrence_across_blocks(spark, alpha, length):
    rng = random.Random(5)
    values = [rng.choice([rng.random()] * 50 + [1e9]) for _ in range(length)]
    df = spark.createDataFrame(list(enumerate(values)), "t int, value double")
    smoothed_df = exponential_average(df, [], ["t"], "value", alpha, "level").orderBy(
        "t"
    )
    expected = values[:1]
    for value in values[1:]:
        expected.append(alpha * value + (1 - alpha) * expected[-1])
    assert [
        level for (level,) in collect_tuples(smoothed_df, "level")
    ] == pytest.approx(expected, rel=1e-12)


@pytest.mark.parametrize("block_rows", [4_096, 25])
def test_exponential_average_handles_extreme_values_and_constant_series(
    spark, block_rows
):
    series = {"constant": [0.5] * 14_000}
    for name, spike in (("huge", -1e155), ("huger", -1e200), ("largest", 1e308)):
        series[name] = [0.5] * 6_732 + [spike] + [0.5] * 7_267
    rows = [
        (name, t, value)
        for name, values in series.items()
        for t, value in enumerate(values)
    ]
    df = create_df(spark, rows, "name string, t int, value double")
    smoothed_pdf = exponential_average(
        df, ["name"], ["t"], "value", 0.05, "level", block_rows=block_rows
    ).toPandas()
    for name, levels in smoothed_pdf.sort_values("t").groupby("name")["level"]:
        expected = accumulate(
            series[name], lambda level, value: 0.05 * value + 0.95 * level
        )
        assert list(levels) == pytest.approx(list(expected), rel=1e-9)
        assert name != "constant" or set(levels) == {0.5}


def test_connected_components_of_path_star_and_cycle_graphs(spark, both_plan_sizes):
    path_nodes = random.Random(6).sample(range(40), 40)
    edges = list(zip(path_nodes, path_nodes[1:])) + [
        (199, leaf) for leaf in range(100, 150)
    ]
    edges += [(200, 201), (201, 202), (202, 200), (201, 200), (300, 300), (301, None)]
    components_df = connected_components(
        spark.createDataFrame(edges, "a int, b int"), "a", "b"
    )
    nodes = [*path_nodes, *range(100, 150), 199, 200, 201, 202]
    assert collect_multiset(components_df) == Counter(
        (node, node // 100 * 100) for node in nodes
    )
