"""Validate every query that has an exact result against its reference SQL."""

import re

import pytest

from meterflow.plans import discover_queries, get_reference_sql
from meterflow.plans.live import queries as live
from tests.helpers import assert_matches_sql, physical_plan, settings
from tests.odd_tables import write_tables

SQL_DEFINED_QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if get_reference_sql(query)
}
# Streaming jobs run against the edge-case tables in their own tests, with fault injection.
BATCH_QUERY_NAMES = [
    name
    for name, query in SQL_DEFINED_QUERIES.items()
    if query.__module__ != live.__name__
]
UNSCALABLE_OPERATOR_PATTERN = (
    "CartesianProduct|NestedLoopJoin|SinglePartition|BatchEvalPython"
)


@pytest.mark.parametrize("name", SQL_DEFINED_QUERIES)
def test_matches_reference_sql_on_sample_tables(spark, data_root, name):
    data_dir = str(data_root / "sf0.001")
    assert_matches_sql(
        SQL_DEFINED_QUERIES[name](spark, data_dir), SQL_DEFINED_QUERIES[name], data_dir
    )


@pytest.mark.parametrize("name", BATCH_QUERY_NAMES)
def test_matches_reference_sql_on_edge_cases_with_skew_in_non_utc_time_zone(
    spark, odd_dir, cluster_like, name
):
    with settings(spark, {"spark.sql.session.timeZone": "America/St_Johns"}):
        result = SQL_DEFINED_QUERIES[name](spark, odd_dir)
        assert_matches_sql(
            result, SQL_DEFINED_QUERIES[name], odd_dir, allow_empty=False
        )
    assert not re.findall(UNSCALABLE_OPERATOR_PATTERN, physical_plan(result))


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("daily_device_energy", 1),
        ("meter_differences", 1),
        ("signed_ledger", 1),
        ("temperature_resample", 1),
        ("clipped_baseline", 1),
        # In these queries, every shuffle after the first operates on daily aggregates.
        ("daily_leak_balance", 3),
        ("leak_episodes", 4),
    ],
)
def test_readings_are_scanned_once_with_predicate_pushdown_and_column_pruning(
    spark, odd_dir, name, shuffles
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 2000}):
        plan = physical_plan(SQL_DEFINED_QUERIES[name](spark, odd_dir))
    (pushed_filters,) = re.findall(r"PushedFilters: (.*), ReadSchema", plan)
    assert "topic" in pushed_filters and "received_at" not in plan
    assert plan.count("Exchange") == shuffles


@pytest.mark.parametrize("name", discover_queries())
def test_returns_no_rows_on_empty_tables(spark, tmp_path, name):
    write_tables(tmp_path)
    assert discover_queries()[name](spark, str(tmp_path)).collect() == []
