"""Skew-tolerant running aggregates over ordered groups of any size.

Watermarks, meter differences, running totals and gap detection all scan one log or sensor in order.
Normally a plain window is enough. A hot group would overload a single task, so it is range-partitioned
into slices: the window runs within each slice, and a second, small window over one summary
row per slice supplies the contribution of the other slices.
"""

from __future__ import annotations

import copy
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import Self

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from meterflow.operators.skew import (
    HotGroups,
    sampled,
    repartition_by_size,
    estimate_task_count,
)
from meterflow.session import cached

SLICE = "_slice"


@dataclass(frozen=True)
class AssociativeAggregate:
    """An associative aggregate (fold) of `value` that ignores nulls.

    `combine` merges the partial result over farther rows with the one over nearer rows; either may be null.
    """

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    depends_on_order: bool = False
    spans_group: bool = False

    def over(self, window: WindowSpec, value: Column | str) -> Column:
        frame_end = Window.unboundedFollowing if self.spans_group else -1
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )


def max_aggregate(value: Column | str) -> AssociativeAggregate:
    return AssociativeAggregate(value, F.max, F.greatest)


def min_aggregate(value: Column | str) -> AssociativeAggregate:
    return AssociativeAggregate(value, F.min, F.least)


def total(value: Column | str) -> AssociativeAggregate:
    return AssociativeAggregate(
        value, F.sum, lambda acc, x: F.coalesce(acc + x, acc, x)
    )


def nearest_non_null(value: Column | str) -> AssociativeAggregate:
    """Build an aggregate for the closest non-null value: the previous one in `preceding`, the next one in `following`."""
    return AssociativeAggregate(
        value,
        lambda column: F.last(column, ignorenulls=True),
        lambda acc, x: F.coalesce(x, acc),
        depends_on_order=True,
    )


def overall(fold: AssociativeAggregate) -> AssociativeAggregate:
    """Extend an aggregate to the whole group. The cross-slice result then already includes the row's own slice."""
    return replace(fold, combine=F.coalesce, spans_group=True)


class OrderedGroups:
    """Rows grouped by `keys` and ordered by a numeric or timestamp column, `position`.

    Group sizes are estimated once, from a sample of `source_df`. The methods then accept that DataFrame or any
    derived from it, provided that keys are not null. Rows with the same position are ordered arbitrarily.
    Pass None to skip sampling when all groups are known to be small.
    A group larger than `most_rows` is sliced even if it is a small fraction of the data.
    """

    def __init__(
        self,
        source_df: DataFrame | None,
        keys: Sequence[str],
        position: str,
        most_rows: float = math.inf,
    ):
        self.keys = list(keys)
        self.position = position
        if source_df is None:
            self._hot = HotGroups(tuple(keys), (), 0, math.inf)
            self._cuts = []
            return
        with cached(
            sampled(source_df).select(*keys, F.col(position).cast("double"))
        ) as sample:
            self._hot = HotGroups.in_sample(sample, keys, most_rows)
            self._cuts = self._even_cuts(sample) if self._hot else []

    def refined(self, key: str) -> Self:
        """Return a copy with an additional grouping key, without resampling."""
        subgroups = copy.copy(self)
        subgroups.keys = [*self.keys, key]
        # Rows already partitioned by the parent keys must not be reshuffled just to size the tasks.
        subgroups._hot = replace(self._hot, all_rows=0)
        return subgroups

    @property
    def slice_keys(self) -> list[str]:
        """The columns that identify a slice in the output of `sliced` or `colocated`."""
        return [*self.keys, SLICE] if self._hot else self.keys

    @property
    def is_sliced(self) -> Column:
        """Whether a row's group may span multiple slices."""
        return self._hot.holds_row

    @property
    def has_hot_position(self) -> bool:
        """Whether one position overflows a slice. It cannot be split, so its rows need pre-aggregating before a shuffle."""
        return len(set(self._cuts)) < len(self._cuts)

    def colocated(
        self, df: DataFrame, merge: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Repartition by slice, so that deduplicating positions by `slice_keys` shares one shuffle with later windows.

        Rows at hot positions are pre-aggregated by `merge`, which must return one row per group and position, with the
        same columns. If a position is hot and `merge` is omitted, the entire shuffle is left to the caller's aggregation.
        """
        if self.has_hot_position:
            if merge is None:
                return self.sliced(df)
            hot_positions = sorted(
                {
                    bound
                    for bound, next_bound in pairwise(self._cuts)
                    if bound == next_bound
                }
            )
            is_hot_position = (
                self._hot.holds_row
                & F.col(self.position).cast("double").isin(hot_positions)
            ).eqNullSafe(True)
            df = df.filter(~is_hot_position).unionByName(
                merge(df.filter(is_hot_position))
            )
        return repartition_by_size(self.sliced(df), self.slice_keys, self._hot.all_rows)

    def rejoined(self, partials: DataFrame, key: str, *agg_exprs: Column) -> DataFrame:
        """Merge per-slice partial results into one row per group and `key`. `agg_exprs` aggregate the other columns."""
        if not self._hot:
            return partials
        return (
            repartition_by_size(partials, [*self.keys, key], self._hot.all_rows)
            .groupBy(*self.keys, key)
            .agg(*agg_exprs)
        )

    def sliced(self, df: DataFrame) -> DataFrame:
        """Add the slice ID column. Adding it up front lets several running aggregates share one shuffle."""
        if not self._hot or SLICE in df.columns:
            return df
        splits = sorted({-math.inf, 0.0, *self._cuts, math.inf})
        bucketizer = Bucketizer(
            splits=splits,
            inputCol="_position",
            outputCol="_range",
            handleInvalid="keep",
        )
        bucketed = bucketizer.transform(
            df.withColumn("_position", F.col(self.position).cast("double"))
        )
        slice_id = F.when(self._hot.holds_row, F.col("_range").cast("int")).otherwise(0)
        return bucketed.select(*df.columns, slice_id.alias(SLICE))

    def preceding(self, df: DataFrame, **folds: AssociativeAggregate) -> DataFrame:
        """Add a column for each aggregate over the group's preceding rows; null on the first row."""
        return self._fold(df, folds, F.asc, F.max_by)

    def following(self, df: DataFrame, **folds: AssociativeAggregate) -> DataFrame:
        """Add a column for each aggregate over the group's following rows; null on the last row."""
        return self._fold(df, folds, F.desc, F.min_by)

    def _fold(
        self,
        df: DataFrame,
        folds: dict[str, AssociativeAggregate],
        sort_order: Callable,
        last_by: Callable,
    ) -> DataFrame:
        sliced = self.sliced(df)
        slice_window = Window.partitionBy(*self.slice_keys).orderBy(
            sort_order(self.position)
        )
        # Spark skips this shuffle if the data is already partitioned this way.
        num_partitions = estimate_task_count(df.sparkSession, self._hot.all_rows)
        partitioned = (
            sliced.repartition(num_partitions, *self.slice_keys)
            if num_partitions
            else sliced
        )
        local_aggregates = partitioned.withColumns(
            {name: fold.over(slice_window, fold.value) for name, fold in folds.items()}
        )
        if not self._hot:
            return local_aggregates

        def aggregate_slice(fold: AssociativeAggregate) -> Column:
            if fold.depends_on_order:
                return last_by(
                    fold.value, F.when(F.isnotnull(fold.value), F.col(self.position))
                )
            return fold.aggregate(fold.value)

        cross_slice_window = Window.partitionBy(*self.keys).orderBy(sort_order(SLICE))
        cross_slice_aggregates = (
            sliced.filter(self._hot.holds_row)
            .groupBy(*self.slice_keys)
            .agg(
                *(
                    aggregate_slice(fold).alias(f"_{name}")
                    for name, fold in folds.items()
                )
            )
            .withColumns(
                {
                    f"_{name}": fold.over(cross_slice_window, f"_{name}")
                    for name, fold in folds.items()
                }
            )
        )
        # The window leaves the rows partitioned and sorted by slice, so the join does not reshuffle them.
        result_columns = (
            fold.combine(F.col(f"_{name}"), F.col(name)).alias(name)
            for name, fold in folds.items()
        )
        return local_aggregates.join(
            cross_slice_aggregates, self.slice_keys, "left"
        ).select(*df.columns, *result_columns)

    def _even_cuts(self, sample: DataFrame) -> list[float]:
        """Compute slice bounds that split the hot rows evenly. The bounds affect only load balance, not results."""
        num_slices = self._hot.parts
        probabilities = [i / num_slices for i in range(1, num_slices)]
        return sample.filter(self._hot.holds_row).approxQuantile(
            self.position, probabilities, 0.1 / num_slices
        )


def compute_range_bounds(df: DataFrame, position: Column, num_ranges: int) -> list[int]:
    """Return ascending integer upper bounds for `num_ranges` similarly sized ranges, ending at the maximum position.

    Returns fewer bounds if positions are heavily duplicated, and none if the input is empty.
    """
    probabilities = [i / num_ranges for i in range(1, num_ranges + 1)]
    quantiles, max_position = df.agg(
        F.percentile_approx(position, probabilities, 100 * num_ranges), F.max(position)
    ).first()
    return (
        []
        if max_position is None
        else sorted(
            {min(bound, max_position) for bound in quantiles[:-1]} | {max_position}
        )
    )


def compute_value_ranks(
    df: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Return one row per group and distinct value, with the counts needed for exact ranks and quantiles.

    `size` is the group's row count, and `above` is the number of rows with a larger value.
    """
    value_order = OrderedGroups(df, keys, value_column)
    value_counts = (
        value_order.colocated(df.select(*keys, value_column))
        .groupBy(*value_order.slice_keys, value_column)
        .count()
    )
    ranked = value_order.following(
        value_counts, above=total("count"), size=overall(total("count"))
    )
    return ranked.select(
        *keys, value_column, "size", F.zeroifnull("above").alias("above")
    )


def value_at_rank(value_column: str, rank: Column) -> Column:
    """Aggregate the output of `compute_value_ranks` to the value at a 1-based ascending rank."""
    return F.min(F.when(F.col("size") - F.col("above") >= rank, F.col(value_column)))
