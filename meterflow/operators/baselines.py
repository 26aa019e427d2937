"""Per-sensor baselines, computed by iterative sigma clipping."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow import topics
from meterflow.functions.values import FLOAT_TOLERANCE
from meterflow.operators.readings import SENSOR_KEYS, filter_valid_readings
from meterflow.operators.skew import HotGroups
from meterflow.session import IterativeMaterializer, cached

# Statistics computed over the remaining values on each clipping pass.
_BASELINE_AGGREGATES = {
    "kept": F.count,
    "baseline": F.avg,
    "deviation": F.stddev_pop,
    "lowest": F.min,
    "highest": F.max,
}
_SUMMARY_COLUMNS = (*SENSOR_KEYS, "size", "passes", *_BASELINE_AGGREGATES)


def compute_clipped_baselines(
    readings: DataFrame, num_stddevs: float = 3.0, max_passes: int = 10
) -> DataFrame:
    """Return each sensor's mean and standard deviation after clipping outliers until convergence or `max_passes`."""
    values = filter_valid_readings(readings, topics.VARYING).select(
        *SENSOR_KEYS, "value"
    )
    hot_groups = HotGroups.find(values, SENSOR_KEYS)
    summaries = _clip_within_partitions(
        values.filter(~hot_groups.holds_row), num_stddevs, max_passes
    )
    if hot_groups:
        with cached(values.filter(hot_groups.holds_row)) as hot_values:
            summaries = summaries.unionByName(
                _clip_across_partitions(hot_values, num_stddevs, max_passes)
            )
    return summaries.select(
        *SENSOR_KEYS,
        F.col("passes").alias("rounds"),
        "kept",
        (F.col("size") - F.col("kept")).alias("discarded"),
        "baseline",
        F.when(F.col("lowest") == F.col("highest"), 0.0)
        .otherwise(F.col("deviation"))
        .alias("deviation"),
    )


def _is_outlier(column: str, num_stddevs: float) -> Column:
    return (
        F.abs(F.col(column) - F.col("baseline"))
        > num_stddevs * F.col("deviation") + FLOAT_TOLERANCE
    )


def _has_outliers(num_stddevs: float) -> Column:
    has_variance = F.col("lowest") < F.col("highest")
    return has_variance & (
        _is_outlier("lowest", num_stddevs) | _is_outlier("highest", num_stddevs)
    )


def _clip_within_partitions(
    values: DataFrame, num_stddevs: float, max_passes: int
) -> DataFrame:
    """Clip sensors that fit in one task. All passes use the same window partitioning, so there is one shuffle.

    A converged sensor keeps only the rows with its minimum value, which carry the result. Most sensors
    converge early, so later passes process few rows.
    """
    sensor_window = Window.partitionBy(*SENSOR_KEYS)
    is_converged = F.col("passes").isNotNull()
    stats = {
        name: F.when(is_converged, F.col(name)).otherwise(
            agg_fn("value").over(sensor_window)
        )
        for name, agg_fn in _BASELINE_AGGREGATES.items()
    }
    should_keep = F.when(is_converged, F.col("value") == F.col("lowest")).otherwise(
        ~_is_outlier("value", num_stddevs)
    )
    has_no_outliers = ~_has_outliers(num_stddevs)

    clipped = values.withColumns(
        {
            "size": F.count("*").over(sensor_window),
            **dict.fromkeys(["passes", *_BASELINE_AGGREGATES], F.lit(None)),
        }
    )
    for pass_number in range(max_passes + 1):
        final_pass = F.when(
            has_no_outliers | F.lit(pass_number == max_passes), pass_number
        )
        clipped = (
            clipped.withColumns(stats)
            .withColumn("passes", F.coalesce("passes", final_pass))
            .filter(should_keep)
        )
    return clipped.select(*_SUMMARY_COLUMNS).dropDuplicates(list(SENSOR_KEYS))


def _clip_across_partitions(
    values: DataFrame, num_stddevs: float, max_passes: int
) -> DataFrame:
    """Clip hot sensors. Their number is bounded, so each pass broadcasts one row per sensor and re-aggregates."""
    stats = [
        agg_fn("value").alias(name) for name, agg_fn in _BASELINE_AGGREGATES.items()
    ]
    has_outliers = _has_outliers(num_stddevs)
    should_keep = F.col("value").between(
        F.col("lowest"), F.col("highest")
    ) & ~_is_outlier("value", num_stddevs)

    initial_summaries = values.groupBy(*SENSOR_KEYS).agg(
        F.count("*").alias("size"), F.lit(0).alias("passes"), *stats
    )
    materializer = IterativeMaterializer("baselines")
    summaries = materializer.store(initial_summaries)
    for pass_number in range(1, max_passes + 1):
        unconverged = summaries.filter(has_outliers)
        if unconverged.isEmpty():
            break
        inliers = values.join(F.broadcast(unconverged), list(SENSOR_KEYS)).filter(
            should_keep
        )
        clipped = inliers.groupBy(*SENSOR_KEYS, "size").agg(
            F.lit(pass_number).alias("passes"), *stats
        )
        summaries = materializer.store(
            clipped.unionByName(summaries.filter(~has_outliers))
        )
    return summaries
