"""State that streaming jobs persist between micro-batches.

Spark's watermark is global across sites, advances only between batches and silently drops late rows,
so it cannot implement the lateness rule. Keyed state functions could, but would process each log's rows in a
batch in a single task. Instead, small state tables next to the checkpoint summarise earlier batches, and each batch
runs the same skew-resistant operators as a batch job. A batch reads and writes only the state of its own sites.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterflow.functions.times import utc_day
from meterflow.operators.ordered import AssociativeAggregate, max_aggregate, overall
from meterflow.operators.readings import (
    LOG_KEYS,
    READING_COLUMNS,
    READING_SCHEMA,
    SENSOR_KEYS,
    ArrivalOrder,
    deduplicate_deliveries,
)
from meterflow.operators.skew import get_hot_group_threshold, lookup
from meterflow.session import alongside, cached
from meterflow.sources.filesystem import matching
from meterflow.sources.tables import LOAD_COLUMN, Table
from meterflow.sources.upserts import DELETED_COLUMN, UpsertTable

# Reason code for a reading whose seq its log has already reached: a duplicate or out-of-order delivery.
SEQ_PASSED = "seq_already_passed"
# State for up to this many sites is selected with a pushed-down filter. Above that, a semi join is used.
LISTED_SITES = 5_000
BATCHES_PER_COMPACTION = 24
# Each range of SITES_PER_RUN consecutive site ids maps to one of BUCKETS partitions.
SITES_PER_RUN, BUCKETS = 4096, 64


class Batch(ExitStack):
    """A micro-batch's `rows` and `tag`, with site and size statistics collected in one pass.

    `size` is the row count, or None if the batch has more than `LISTED_SITES` sites.
    Exiting the ``with`` block waits for side outputs and unpersists cached DataFrames.
    """

    def __init__(self, df: DataFrame, tag: str):
        super().__init__()
        site_counts = dict(
            df.groupBy("site_id")
            .count()
            .orderBy(F.desc("count"))
            .take(LISTED_SITES + 1)
        )
        hot_threshold = get_hot_group_threshold(df.sparkSession)
        self.tag = tag
        self.is_empty = not site_counts
        self._sites = (
            [site for site in site_counts if site is not None]
            if len(site_counts) <= LISTED_SITES
            else None
        )
        self.size = None if self._sites is None else sum(site_counts.values())
        self.is_small = self.size is not None and self.size <= hot_threshold
        # A site's row count bounds that of its logs, so most batches can rule out hot keys without sampling.
        self.may_be_hot = max(site_counts.values(), default=0) > hot_threshold
        self.rows = self.sized(df)

    def sized(self, df: DataFrame) -> DataFrame:
        """Coalesce `df` to one partition to avoid shuffles if the batch is within the hot group threshold."""
        return df.coalesce(1) if self.is_small else df

    def cached(self, df: DataFrame) -> DataFrame:
        """Cache a DataFrame that is reused by several writes in this batch."""
        return self.sized(self.enter_context(cached(df)))

    def meanwhile(self, write_fn: Callable[[], object]) -> None:
        """Write a side output in the background. Later steps must not read it. A failed write fails the batch."""
        self.enter_context(alongside(self.rows.sparkSession, write_fn))

    def at_own_sites(self, state_df: DataFrame) -> DataFrame:
        if self._sites is None:
            return state_df.join(
                self.rows.select("site_id").distinct(), "site_id", "left_semi"
            )
        buckets = sorted({site // SITES_PER_RUN % BUCKETS for site in self._sites})
        site_filter = F.expr(
            f"site_id IN ({', '.join(f'{site}L' for site in self._sites) or 'NULL'})"
        )
        filtered_df = state_df.filter(F.col("bucket").isin(buckets) & site_filter)
        # A large fleet has many state files, so keep the scan parallel even if the result fits in one partition.
        return (
            filtered_df.repartition(1)
            if self.is_small and len(state_df.inputFiles()) > BUCKETS
            else self.sized(filtered_df)
        )


class SiteState(UpsertTable):
    """A state table whose key includes the site, partitioned by site bucket."""

    def __init__(self, spark: SparkSession, path: str, schema: str, key: Sequence[str]):
        super().__init__(
            spark,
            path,
            f"{schema}, bucket int",
            key,
            ["bucket"],
            BATCHES_PER_COMPACTION,
        )

    def before(self, batch: Batch) -> DataFrame:
        """Read the state of the batch's sites as of the end of the previous batch."""
        return batch.at_own_sites(self.read(before=batch.tag)).drop("bucket")

    def update(
        self, df: DataFrame, batch: Batch, forget: Column | bool = False
    ) -> DataFrame:
        """Upsert `df`, deleting the rows that match `forget`.

        Return all rows as stored, including deleted ones, so a retry gets the same result.
        """
        bucket = F.pmod(
            F.shiftright("site_id", SITES_PER_RUN.bit_length() - 1), F.lit(BUCKETS)
        )
        load = self.append(
            df.withColumns({"bucket": bucket, DELETED_COLUMN: F.lit(forget)}), batch.tag
        )
        return batch.sized(
            self._scan([load]).drop(LOAD_COLUMN, DELETED_COLUMN, "bucket")
        )


class IncrementalArrivalOrder(ArrivalOrder):
    """Arrival order within a batch, seeded with per-sensor summary readings from all earlier batches.

    `sensors` holds the summary readings for the batch's sites before and after the batch. Readings with a seq
    that their group has already reached are excluded.
    """

    def __init__(
        self,
        readings: DataFrame,
        sensors: DataFrame,
        keys: Sequence[str],
        may_be_hot: bool,
    ):
        self.sensors = sensors
        previous_state = sensors.filter(F.col("past_seq").isNotNull())
        summary_columns = (
            F.col(f"past_{name}").alias(name) for name in ("seq", "ts", "value")
        )
        self._stand_ins = previous_state.select(
            *SENSOR_KEYS, *summary_columns, "past_seq"
        )
        super().__init__(self._after_stand_ins(readings) if may_be_hot else None, keys)

    def preceding(self, df: DataFrame, **aggregates: AssociativeAggregate) -> DataFrame:
        annotated_df = super().preceding(
            self._after_stand_ins(df),
            passed=overall(max_aggregate("past_seq")),
            **aggregates,
        )
        return annotated_df.filter("passed IS NULL OR seq > passed").drop(
            "past_seq", "passed"
        )

    def open_days(self) -> DataFrame:
        """Return each log's `open_day` after the batch. All earlier days are closed."""
        return self.sensors.groupBy(*LOG_KEYS).agg(
            utc_day(F.max("ts")).alias("open_day")
        )

    def _after_stand_ins(self, df: DataFrame) -> DataFrame:
        return df.unionByName(self._stand_ins, allowMissingColumns=True)


class SensorProgressState:
    """State with one summary reading per sensor: its latest seq, latest value and maximum timestamp.

    Watermarks and deltas need no other history. This state cannot distinguish duplicate deliveries from
    out-of-order ones, so both are excluded from the metrics and written to the `set_aside` output table.
    """

    def __init__(self, spark: SparkSession, output: str, checkpoint: str):
        schema = f"{READING_SCHEMA}, past_seq long, past_ts timestamp, past_value double, first_new_seq long"
        self._state = SiteState(spark, f"{checkpoint}/progress", schema, SENSOR_KEYS)
        self.set_aside = Table(
            spark,
            f"{output}/set_aside",
            f"{READING_SCHEMA}, passed long, reason string",
        )

    def advance(
        self, readings: DataFrame, batch: Batch, keys: Sequence[str] = LOG_KEYS
    ) -> IncrementalArrivalOrder:
        """Update the state with `readings` and return their arrival order, continued from earlier batches."""
        past_columns = {f"past_{name}": F.col(name) for name in ("seq", "ts", "value")}
        previous_state = (
            self._state.before(batch).select(*READING_COLUMNS).withColumns(past_columns)
        )
        combined_df = readings.select(*READING_COLUMNS).unionByName(
            previous_state, allowMissingColumns=True
        )
        new_state = combined_df.groupBy(*SENSOR_KEYS).agg(
            F.max("seq").alias("seq"),
            F.max("ts").alias("ts"),
            F.max_by("value", "seq").alias("value"),
            F.min(F.when(F.col("past_seq").isNull(), F.col("seq"))).alias(
                "first_new_seq"
            ),
            *(F.max(name).alias(name) for name in past_columns),
        )
        sensors = self._state.update(new_state, batch)
        batch.meanwhile(
            lambda: self._set_aside_overtaken(readings, sensors, keys, batch.tag)
        )
        return IncrementalArrivalOrder(readings, sensors, keys, batch.may_be_hot)

    def _set_aside_overtaken(
        self, readings: DataFrame, sensors: DataFrame, keys: Sequence[str], tag: str
    ) -> None:
        seq_bounds = sensors.groupBy(*keys).agg(
            F.max("past_seq").alias("passed"), F.min("first_new_seq").alias("first")
        )
        affected_groups = seq_bounds.filter("first <= passed")
        if not affected_groups.isEmpty():
            stale_df = lookup(
                readings.select(*READING_COLUMNS), affected_groups, keys, "inner"
            ).filter("seq <= passed")
            self.set_aside.append(
                deduplicate_deliveries(stale_df).withColumn(
                    "reason", F.lit(SEQ_PASSED)
                ),
                tag,
            )


class OpenDayState:
    """Running daily sums of `figures` by `keys` (both DDL strings), retained until the day can no longer be revised."""

    def __init__(
        self,
        spark: SparkSession,
        checkpoint: str,
        keys: str,
        figures: str,
        revisable_days: Column | int = 0,
    ):
        self._keys = [*StructType.fromDDL(keys).names, "day"]
        self._figures = StructType.fromDDL(figures).names
        self._revisable_days = revisable_days
        schema = f"{keys}, day date, {figures}, closed boolean, due boolean"
        self._state = SiteState(spark, f"{checkpoint}/open_days", schema, self._keys)

    def advance(
        self, increments: DataFrame, open_days: DataFrame, batch: Batch
    ) -> DataFrame:
        """Add `increments` to the running sums and return the full totals for days the batch closed or revised.

        `open_days` gives the `open_day` by a subset of the key columns; keys missing from it have no closed days.
        Unchanged days, such as those waiting on an idle topic, are not rewritten.
        """
        columns = [*self._keys, *self._figures]
        previous_state = self._state.before(batch).selectExpr(
            *columns, "false AS added", "closed AS published"
        )
        flags = (F.bool_or(name).alias(name) for name in ("added", "published"))
        days_closed = F.zeroifnull(F.datediff("open_day", "day"))
        if batch.is_small:
            # Both sides already have a single partition, so a broadcast would only add a Spark job.
            open_days = open_days.hint("shuffle_hash")
        changed_df = (
            increments.selectExpr(*columns, "true AS added", "false AS published")
            .unionByName(previous_state)
            .groupBy(*self._keys)
            .agg(*(F.sum(name).alias(name) for name in self._figures), *flags)
            .join(
                open_days,
                [name for name in open_days.columns if name != "open_day"],
                "left",
            )
            .withColumns(
                {"closed": days_closed > 0, "final": days_closed > self._revisable_days}
            )
            .withColumn("due", F.expr("closed AND (added OR NOT published)"))
            .filter("added OR due OR final")
        )
        return (
            self._state.update(changed_df, batch, forget=F.col("final"))
            .filter("due")
            .select(*columns)
        )


def stale_state(spark: SparkSession, checkpoint: str) -> list[str]:
    """List the state folders under `checkpoint` that earlier runs left behind and no restart needs."""
    stale_folders = []
    for table_name in sorted(
        {
            folder.partition("/")[0]
            for folder in matching(spark, checkpoint, f"*/{LOAD_COLUMN}=*")
        }
    ):
        path = f"{checkpoint}/{table_name}"
        schema = "site_id long"
        bucket_folders = matching(spark, path, f"{LOAD_COLUMN}=*/bucket=*")
        table = (
            SiteState(spark, path, schema, ["site_id"])
            if bucket_folders
            else Table(spark, path, schema)
        )
        stale_folders += table.obsolete_folders()
    return stale_folders
