"""Streaming ingestion from the sensor topics into the series store."""

from __future__ import annotations

import logging
from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterflow.jobs.ingest import UndecodableMessage, quarantine_table
from meterflow.operators import series
from meterflow.operators.messages import (
    decode,
    select_decoded_readings,
    find_first_undecodable,
    repair,
    subscribed,
    undecodable,
)
from meterflow.operators.readings import LOG_KEYS, MESSAGE_KEYS
from meterflow.operators.skew import HotGroups, lookup, ensure_parallelism
from meterflow.session import cached
from meterflow.sources.catalog import RAW, Catalog
from meterflow.sources.feeds import read_message_stream, require_no_rate_limit
from meterflow.sources.series_store import SeriesStore
from meterflow.streaming.carried import (
    Batch,
    OpenDayState,
    SensorProgressState,
    SiteState,
)
from meterflow.streaming.job import StatefulJob

logger = logging.getLogger(__name__)


class HaltedLogs:
    """Tracks the logs that a strict job has halted, with the seq and reason of each log's first undecodable message."""

    def __init__(self, spark: SparkSession, store: str):
        self._state = SiteState(
            spark,
            f"{store}/halted",
            "site_id long, topic string, seq long, reason string",
            LOG_KEYS,
        )

    def read(self) -> DataFrame:
        return self._state.read().select(*MESSAGE_KEYS, "reason")

    def admit(self, decoded: DataFrame, batch: Batch) -> DataFrame:
        """Record newly halted logs and filter out messages at or after each log's first undecodable message."""
        site_messages = decoded.filter(F.col("site_id").isNotNull()).select(
            *MESSAGE_KEYS, "reason"
        )
        halts = self._state.update(
            find_first_undecodable(
                site_messages.unionByName(self._state.before(batch))
            ),
            batch,
        )
        if first_halt := halts.first():
            logger.error(
                "At least one log is halted. %s", UndecodableMessage(*first_halt)
            )
            with_stop_seq = lookup(
                decoded,
                halts.select(*LOG_KEYS, F.col("seq").alias("stop_seq")),
                LOG_KEYS,
            )
            return with_stop_seq.filter("stop_seq IS NULL OR seq < stop_seq")
        return decoded

    def raise_first(self) -> None:
        if first_halt := self.read().orderBy(*LOG_KEYS).first():
            raise UndecodableMessage(*first_halt)


class StoreJob(StatefulJob):
    """Decodes messages, quarantines invalid ones, and upserts points for the rest in one write per batch.

    A `forgiving` job first tries to repair undecodable messages. A `strict` job permanently halts a log at its first
    undecodable message, while other logs continue. Messages without a site belong to no log and never cause a halt.
    """

    def __init__(
        self,
        spark: SparkSession,
        catalog: Catalog,
        store: str,
        checkpoint: str,
        forgiving: bool = False,
        strict: bool = False,
    ):
        super().__init__(spark, store, checkpoint)
        self.forgiving = forgiving
        self.catalog = catalog
        self.topics = catalog.topics
        self.store = SeriesStore(spark, store)
        self.quarantine = quarantine_table(spark, store)
        self.halted = HaltedLogs(spark, store) if strict else None

    def watch(
        self, source: str, every: str | None = None, **options: str
    ) -> StreamingQuery:
        """Start consuming the topics at `source`, from the checkpoint if any, otherwise from the earliest message."""
        require_no_rate_limit(options)
        return self.start(
            read_message_stream(self.spark, source, self.topics, **options), every=every
        )

    def run(self, source: str, every: str | None = None, **options: str) -> None:
        """Run `watch` until the query terminates, then raise `UndecodableMessage` if any log is halted."""
        self.watch(source, every, **options).awaitTermination()
        if self.halted:
            self.halted.raise_first()

    def prepare(self, stream: DataFrame) -> DataFrame:
        return subscribed(stream, self.topics)

    def process(self, batch: DataFrame, tag: str) -> None:
        messages = decode(ensure_parallelism(batch))
        # Sizing the batch materializes the cache, so the source is read once and concurrent steps don't decode it twice.
        with cached(repair(messages) if self.forgiving else messages) as decoded:
            super().process(decoded, tag)

    def apply(self, batch: Batch) -> None:
        decoded = batch.rows
        batch.meanwhile(lambda: self.quarantine.upsert(undecodable(decoded), batch.tag))
        self.store_points(
            select_decoded_readings(
                self.halted.admit(decoded, batch) if self.halted else decoded
            ),
            batch,
        )

    @abstractmethod
    def store_points(self, readings: DataFrame, batch: Batch) -> None:
        """Upsert the points that a batch's readings add or change."""

    def result(self) -> DataFrame:
        return self.store.read()

    def _upsert(
        self, readings: DataFrame, batch: Batch, *candidates: DataFrame
    ) -> None:
        """Upsert the latest of the `candidates` for each point, in a single shuffle unless there are hot keys."""
        if batch.may_be_hot or batch.size is None:
            hot_groups = HotGroups.find(readings, [*LOG_KEYS, "ts"])
            size = 0 if hot_groups else hot_groups.all_rows
        else:
            size = 0 if batch.is_small else batch.size
        self.store.upsert(
            series.deduplicate_points(*candidates, size=size),
            "stream",
            batch.tag,
            arranged=size > 0,
        )


class RawArchive(StoreJob):
    """Archives every reading at its event time, regardless of lateness. Needs no state from previous batches."""

    def store_points(self, readings: DataFrame, batch: Batch) -> None:
        self._upsert(
            readings, batch, series.copies(readings, self.catalog.in_tier(RAW))
        )


class Telemetry(StoreJob):
    """The main job: keeps every raw and derived series in the catalog up to date.

    Copies, differences and rejected readings are written immediately. A daily aggregate is written once all its
    topics have advanced past that day, and upserted again whenever an accepted late reading changes it.
    """

    def __init__(
        self,
        spark: SparkSession,
        catalog: Catalog,
        store: str,
        checkpoint: str,
        **validation: bool,
    ):
        super().__init__(spark, catalog, store, checkpoint, **validation)
        self.progress = SensorProgressState(spark, store, checkpoint)
        self._days = OpenDayState(
            spark,
            checkpoint,
            keys="site_id long, tier string, path string, derivation string, lateness_days int",
            figures="total double, readings long",
            revisable_days=series.allowed_lateness_days(),
        )

    def store_points(self, readings: DataFrame, batch: Batch) -> None:
        arrivals = self.progress.advance(readings, batch)
        daily_partials = batch.cached(series.day_parts(readings, arrivals))
        open_days = series.get_first_open_days(arrivals.sensors, self.catalog)
        daily_totals = self._days.advance(
            series.compute_contributions(daily_partials, self.catalog), open_days, batch
        )
        reading_candidates = series.build_per_reading_candidates(
            readings, arrivals, daily_partials, self.catalog
        )
        self._upsert(
            readings,
            batch,
            *reading_candidates,
            series.build_daily_points(daily_totals),
        )


def start_telemetry(
    spark: SparkSession,
    source: str,
    catalog: Catalog,
    store: str,
    checkpoint: str,
    every: str | None = None,
    forgiving: bool = False,
    **options: str,
) -> StreamingQuery:
    """Start the main job on the topics at `source`, from the checkpoint if any, otherwise from the earliest message."""
    return Telemetry(spark, catalog, store, checkpoint, forgiving=forgiving).watch(
        source, every, **options
    )
