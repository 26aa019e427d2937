"""Column expression helpers for values and topics."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterflow import topics

# Added to thresholds so that floating-point error does not change the result of a comparison.
FLOAT_TOLERANCE = 1e-6


def is_finite(value: Column | str) -> Column:
    """Check whether a value is finite. Returns false for NaN and either infinity, and null for null.

    Spark orders NaN above infinity, so two comparisons are enough, and both can be pushed down to the Parquet scan.
    """
    column = F.col(value) if isinstance(value, str) else value
    return (column > -math.inf) & (column < math.inf)


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp the value to [low, high]. Unlike `least` and `greatest`, this preserves nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def map_lookup(
    key_col: str, mapping: Mapping[str, object], default: object = None
) -> Column:
    """Look up column `key_col` in a small literal mapping, falling back to `default`."""
    return F.coalesce(
        *(
            F.when(F.col(key_col) == key, F.lit(value))
            for key, value in mapping.items()
        ),
        F.lit(default),
    )


def sum_if(condition: Column, value: Column | str = "value") -> Column:
    """Sum `value` over the rows that match the condition. Returns null if no rows match."""
    return F.sum(F.when(condition, F.col(value) if isinstance(value, str) else value))


def utility_of_topic() -> Column:
    return map_lookup(
        "topic",
        {
            topic: utility.name
            for utility in topics.UTILITIES
            for topic in utility.topics
        },
    )


def is_meter() -> Column:
    return F.col("topic").isin(*topics.METERS)
