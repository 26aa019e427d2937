"""Leak classification trained on past inspection results."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow import topics
from meterflow.models.logistic import build_piecewise_linear_features, with_probability
from meterflow.operators.balances import BALANCE_KEY, compute_midnight_balance
from meterflow.session import materialize

SHARE_KNOTS = (0.0, 0.1, 0.2, 0.3, 0.4, 0.6)
HISTORY_DAYS = 28
RECENT_DAYS = 2


def build_loss_features(readings: DataFrame, required_days: DataFrame) -> DataFrame:
    """Build loss features as of the end of each day, for the days with readings and those in `required_days`.

    `loss_share` is the fraction of the meter delta that no device accounts for. Missing readings would inflate
    it, so both sides are first scaled to their usual reading count. `excess` is its difference from the site's
    low-loss baseline. `recent_share` forward-fills it from the preceding days, since leaks tend to persist.
    """
    days = compute_midnight_balance(readings).join(
        required_days.select(*BALANCE_KEY, "day").distinct(),
        [*BALANCE_KEY, "day"],
        "full",
    )
    day_window = Window.partitionBy(*BALANCE_KEY).orderBy(F.unix_date("day"))
    history_window = day_window.rangeBetween(-HISTORY_DAYS, 0)
    recent_window = day_window.rangeBetween(-RECENT_DAYS, 0)

    def adjust_for_coverage(amount_col: str, count_col: str) -> Column:
        return F.col(amount_col) * F.try_divide(
            F.percentile(F.nullifzero(count_col), 0.5).over(history_window), count_col
        )

    loss_share = F.when(
        F.col("metered") > 0,
        1
        - adjust_for_coverage("used", "device_readings")
        / adjust_for_coverage("metered", "meters"),
    )
    valid_share = F.when(F.col("loss_share") >= 0, F.col("loss_share"))
    return days.withColumn("loss_share", loss_share).select(
        *BALANCE_KEY,
        "day",
        "loss_share",
        (
            F.col("loss_share")
            - F.percentile(F.abs("loss_share"), 0.25).over(history_window)
        ).alias("excess"),
        F.last(valid_share, ignorenulls=True).over(recent_window).alias("recent_share"),
    )


def score_inspections(
    inspections: DataFrame, readings: DataFrame, score_from: date
) -> DataFrame:
    """Train on labelled inspections before `score_from`, and predict `leak_probability` for those on or after it."""
    is_known_utility = F.col("utility").isin(
        [utility.name for utility in topics.UTILITIES]
    )
    valid_inspections = (
        inspections.filter(is_known_utility & F.col("inspected_on").isNotNull())
        .select(
            "inspection_id",
            *BALANCE_KEY,
            F.col("inspected_on").alias("day"),
            "leak_found",
        )
        .distinct()
    )
    examples = materialize(
        valid_inspections.join(
            build_loss_features(readings, valid_inspections),
            [*BALANCE_KEY, "day"],
            "left",
        ),
        "leak-examples",
    )
    train_df = examples.filter(
        (F.col("day") < score_from) & F.col("leak_found").isNotNull()
    )
    features = [
        feature
        for name in ("loss_share", "excess", "recent_share")
        for feature in build_piecewise_linear_features(F.col(name), SHARE_KNOTS)
    ]
    scoring_df = examples.filter(F.col("day") >= score_from)
    scored = with_probability(
        scoring_df, train_df, features, "leak_found", penalty=0.05
    )
    return scored.select(
        "inspection_id",
        *BALANCE_KEY,
        "leak_found",
        F.col("probability").alias("leak_probability"),
    )
