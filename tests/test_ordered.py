import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from meterflow.operators.ordered import (
    OrderedGroups,
    compute_range_bounds,
    max_aggregate,
    nearest_non_null,
    overall,
    min_aggregate,
    total,
    value_at_rank,
    compute_value_ranks,
)
from meterflow.operators.readings import ArrivalOrder
from meterflow.operators.skew import HotGroups, lookup, salted_join
from tests.helpers import make_df, physical_plan, collect_rows, settings


@pytest.fixture(scope="module")
def rows():
    """Return many small groups and one large group with a long run of nulls and positions at both int64 limits."""
    rng = random.Random(3)
    positions = [
        -(2**63),
        *sorted(rng.sample(range(-1000, 1000), 400)),
        2**63 - 2,
        2**63 - 1,
    ]
    large_group = [
        ("large", pos, None if 100 < i < 200 else rng.randrange(-50, 50))
        for i, pos in enumerate(positions)
    ]
    small_groups = [
        (f"small {i:02d}", pos, rng.choice((None, 1, 2, 7)))
        for i in range(20)
        for pos in range(rng.randrange(1, 5))
    ]
    return large_group + small_groups


def _compute_expected_aggregates(values):
    non_null = [value for value in values if value is not None]
    return (
        (max(non_null), min(non_null), sum(non_null), non_null[-1])
        if non_null
        else (None,) * 4
    )


@pytest.mark.parametrize(
    "method, reach, scope",
    [
        ("preceding", lambda agg: agg, lambda values, i: values[:i]),
        ("following", lambda agg: agg, lambda values, i: values[:i:-1]),
        ("preceding", overall, lambda values, i: values),
    ],
    ids=["preceding", "following", "overall"],
)
def test_window_aggregates_match_python_reference(
    spark, rows, either_plan, method, reach, scope
):
    df = make_df(spark, "key string, at long, value long", rows).repartition(5)
    aggregates = {
        "high": max_aggregate("value"),
        "low": min_aggregate("value"),
        "sum": total("value"),
        "near": nearest_non_null("value"),
    }
    aggregates = {name: reach(agg) for name, agg in aggregates.items()}
    expected = []
    for _, group_rows in groupby(rows, key=lambda row: row[0]):
        group_rows = list(group_rows)
        expected += [
            (
                *row,
                *_compute_expected_aggregates(
                    scope([group_row[2] for group_row in group_rows], i)
                ),
            )
            for i, row in enumerate(group_rows)
        ]
    assert (
        collect_rows(
            getattr(OrderedGroups(df, ["key"], "at"), method)(df, **aggregates)
        )
        == expected
    )


@pytest.mark.parametrize("copies", [2, 300])
def test_arrival_order_deduplicates_redelivered_readings(spark, either_plan, copies):
    log = [(1, "water", seq, float(seq)) for seq in range(200)]
    deliveries = make_df(
        spark,
        "site_id long, topic string, seq long, value double",
        log + [log[70]] * copies,
    )
    lagged_df = ArrivalOrder(deliveries).preceding(
        deliveries, previous=nearest_non_null("value")
    )
    assert collect_rows(lagged_df, "seq", "previous") == [
        (seq, seq - 1 if seq else None) for seq in range(200)
    ]


def test_exact_quantiles_with_ties(spark, rows, either_plan):
    non_null_rows = [row for row in rows if row[2] is not None]
    ranks = compute_value_ranks(
        make_df(spark, "key string, at long, value long", non_null_rows),
        ["key"],
        "value",
    )
    upper_medians = ranks.groupBy("key").agg(
        value_at_rank("value", F.floor(F.col("size") / 2) + 1).alias("median")
    )
    sorted_values_by_key = {
        key: sorted(row[2] for row in group_rows)
        for key, group_rows in groupby(non_null_rows, key=lambda row: row[0])
    }
    assert dict(collect_rows(upper_medians)) == {
        key: values[len(values) // 2] for key, values in sorted_values_by_key.items()
    }


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return a skewed DataFrame where key 0 has a third of the rows and positions are unevenly distributed."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000 + 1)
    return spark.range(1_200_000).select(
        key.alias("key"), (F.col("id") * F.col("id") * F.col("id")).alias("at")
    )


@pytest.mark.parametrize("tasks", [8, 1000])
def test_skewed_group_is_split_into_small_slices(spark, lopsided, tasks):
    with settings(spark, {"spark.sql.shuffle.partitions": tasks}):
        ordered_groups = OrderedGroups(lopsided, ["key"], "at")
    slice_sizes = (
        ordered_groups.sliced(lopsided).groupBy(*ordered_groups.slice_keys).count()
    )
    assert slice_sizes.agg(F.max("count")).first()[0] < 60_000
    assert slice_sizes.filter("key > 0").count() == 1000


def test_finds_no_hot_groups_in_uniform_or_empty_data(lopsided):
    assert not HotGroups.find(lopsided.filter("key > 0"), ["key"])
    assert not HotGroups.find(lopsided.limit(0), ["key"])


@pytest.mark.parametrize("join", [salted_join, lookup])
@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_aware_joins_match_plain_join(spark, rows, either_plan, join, how):
    fact_df = make_df(
        spark,
        "key string, at long, value long",
        rows + [(None, i, 1) for i in range(100)],
    )
    lookup_df = make_df(
        spark,
        "key string, label string",
        [("large", "a"), ("large", "b"), ("small 03", None), (None, "c")],
    )
    assert collect_rows(join(fact_df, lookup_df, ["key"], how)) == collect_rows(
        fact_df.join(lookup_df, "key", how)
    )


def test_lookup_table_above_size_limit_is_not_broadcast(spark, rows, cluster_like):
    fact_df = make_df(spark, "key string, at long, value long", rows)
    plan = physical_plan(lookup(fact_df, fact_df.select("key").distinct(), ["key"]))
    assert "Broadcast" not in plan and "_salt" in plan


def test_range_bounds_end_exactly_at_max_position(spark):
    df = spark.range(2**62, 2**62 + 3)
    assert compute_range_bounds(df, F.col("id"), 3)[-1] == 2**62 + 2
    assert compute_range_bounds(spark.range(90), F.col("id"), 3) == [29, 59, 89]
    assert compute_range_bounds(spark.range(0), F.col("id"), 3) == []
