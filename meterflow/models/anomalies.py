"""Unsupervised anomaly scoring per site and day."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.times import HOUR, day_start, is_weekend, shift_time, utc_day
from meterflow.functions.values import clamp, is_finite
from meterflow.operators.ordered import compute_value_ranks
from meterflow.operators.rollups import aggregate_site_days
from meterflow.operators.sites import with_local_time
from meterflow.operators.skew import salted_join
from meterflow.session import materialize

# Each factor's daily metric and minimum dispersion. The minimum avoids flagging tiny changes at very stable sites.
FACTORS = {
    "electrical": ("electrical_wh", 1.0),
    "hvac": ("hvac_wh", 1.0),
    "water": ("water_litres", 0.1),
    "temperature": ("mean_c", 0.3),
    "motion": ("motion", 1.0),
}
MIN_RELATIVE_DISPERSION = 0.02
# Converts a median absolute deviation to a standard deviation, assuming normally distributed data.
MAD_TO_SIGMA = 1.4826
MIN_COMPARABLE_DAYS = 4
# Z-scores are clipped to this magnitude when estimating correlations, so outliers do not distort the estimate.
OUTLIER_THRESHOLD = 3.0
# A missing topic gets the z-score SILENCE_Z if the site reports it on at least USUAL_PRESENCE of its days.
USUAL_PRESENCE, SILENCE_Z = 0.8, -4.0
# A day with no same-day arrivals and less than this fraction of the usual reading count is treated as a clock fault.
MIN_COVERAGE = 0.5


def deviations(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Compute each factor's robust z-score per site and day, relative to the site's days of the same type.

    Day types are weekday and weekend in local time. A factor with no readings is null, unless the site usually
    reports it. `coverage` is the day's reading count as a fraction of the site's usual count. Days flagged as
    `clock_fault` have no z-scores and do not affect those of other days.
    """
    daily_totals = aggregate_site_days(
        readings, heard=F.lit(True), same_day=utc_day("received_at") == utc_day("ts")
    )
    midday_df = daily_totals.withColumn("ts", shift_time(day_start("day"), 12 * HOUR))
    by_site = Window.partitionBy("site_id")
    by_day_type = Window.partitionBy("site_id", is_weekend("local_day"))
    has_same_day_readings = F.col("same_day") > 0
    is_valid_day = ~F.col("clock_fault")
    days = (
        with_local_time(midday_df.repartition("site_id"), sites, summed=True)
        .withColumn(
            "usual",
            F.median(F.when(has_same_day_readings, F.col("heard"))).over(by_site),
        )
        .withColumn(
            "coverage",
            F.col("heard") / F.coalesce("usual", F.max("heard").over(by_site)),
        )
        .withColumn(
            "clock_fault", ~has_same_day_readings & (F.col("coverage") < MIN_COVERAGE)
        )
    )

    def compute_residual(metric: str) -> Column:
        has_enough_days = F.count(metric).over(by_day_type) >= MIN_COMPARABLE_DAYS
        return F.col(metric) - F.when(
            has_enough_days, F.median(metric).over(by_day_type)
        ).otherwise(F.median(metric).over(by_site))

    def compute_z_score(factor: str, metric: str, min_dispersion: float) -> Column:
        mad = F.greatest(
            F.median(F.abs(factor)).over(by_day_type),
            F.median(F.abs(factor)).over(by_site),
        )
        baseline = F.abs(F.col(metric) - F.col(factor))
        dispersion = F.greatest(
            MAD_TO_SIGMA * mad,
            MIN_RELATIVE_DISPERSION * baseline,
            F.lit(min_dispersion),
        )
        is_expected = F.count(metric).over(by_day_type) >= USUAL_PRESENCE * F.count_if(
            is_valid_day
        ).over(by_day_type)
        return F.coalesce(
            F.col(factor) / dispersion, F.when(is_valid_day & is_expected, SILENCE_Z)
        )

    cleaned = days.withColumns(
        {
            name: F.when(is_valid_day & is_finite(name), F.col(name))
            for name, _ in FACTORS.values()
        }
    )
    residuals = cleaned.withColumns(
        {factor: compute_residual(metric) for factor, (metric, _) in FACTORS.items()}
    )
    z_scores = (
        compute_z_score(factor, *FACTORS[factor]).alias(f"{factor}_z")
        for factor in FACTORS
    )
    return residuals.select("site_id", "day", "coverage", "clock_fault", *z_scores)


def rank_anomalous_days(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Return each site-day's anomaly `score`, `fleet_rank` (1 is the most anomalous) and `main_factor`.

    The score is the Mahalanobis norm of the day's `deviations`. Correlated factors count once when they move
    together, and more when they diverge, such as when energy rises while water and motion fall. Days flagged
    as clock faults score 0 and rank last.
    """
    days = materialize(deviations(readings, sites), "deviations")
    z_scores = [F.zeroifnull(f"{factor}_z") for factor in FACTORS]
    whitened = (
        sum(float(weight) * value for weight, value in zip(row, z_scores))
        for row in _compute_whitening_matrix(days, z_scores)
    )
    magnitudes = (
        F.struct(F.abs(value).alias("size"), F.lit(factor).alias("factor"))
        for factor, value in zip(FACTORS, z_scores)
    )
    scored = days.withColumns(
        {
            "score": F.round(F.sqrt(sum(component**2 for component in whitened)), 6),
            "main_factor": F.greatest(*magnitudes)["factor"],
            "fleet": F.lit(0),
        }
    )
    scored = scored.withColumn(
        "standing", F.when(F.col("clock_fault"), -1.0).otherwise(F.col("score"))
    )
    ranks = compute_value_ranks(scored, ["fleet"], "standing").select(
        "standing", (F.col("above") + 1).alias("fleet_rank")
    )
    detail_cols = (
        "main_factor",
        "coverage",
        "clock_fault",
        *(f"{factor}_z" for factor in FACTORS),
    )
    return salted_join(scored, ranks, ["standing"]).select(
        "site_id", "day", "score", "fleet_rank", *detail_cols
    )


def _compute_whitening_matrix(days: DataFrame, z_scores: list[Column]) -> np.ndarray:
    """Compute the matrix that removes the fleet-wide correlation between the factors."""
    clipped = [
        clamp(value, -OUTLIER_THRESHOLD, OUTLIER_THRESHOLD) for value in z_scores
    ]
    products = days.agg(
        *(F.zeroifnull(F.avg(a * b)) for a in clipped for b in clipped)
    ).first()
    moments = np.reshape(products, (len(z_scores), len(z_scores)))
    scale = np.sqrt(np.maximum(np.diag(moments), 1e-12))
    # Shrinkage keeps the matrix invertible when factors are missing or perfectly correlated.
    correlation = 0.9 * moments / np.outer(scale, scale)
    np.fill_diagonal(correlation, 1.0)
    return np.linalg.inv(np.linalg.cholesky(correlation))
