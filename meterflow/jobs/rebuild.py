"""Full rebuild of the series store by replaying the message log from the beginning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow.jobs.ingest import UndecodableMessage, quarantine_table
from meterflow.operators.messages import (
    decode,
    select_decoded_readings,
    find_first_undecodable,
    repair,
    undecodable,
)
from meterflow.operators.readings import LOG_KEYS
from meterflow.operators.series import build_all_points
from meterflow.operators.skew import ensure_parallelism
from meterflow.session import staged
from meterflow.sources.catalog import Catalog
from meterflow.sources.feeds import read_message_log
from meterflow.sources.series_store import SeriesStore


def rebuild_store(
    spark: SparkSession,
    source: str,
    catalog: Catalog,
    store: str,
    file_format: str = "parquet",
    forgiving: bool = False,
    strict: bool = False,
    **options: str,
) -> DataFrame:
    """Overwrite the store with all declared series built from the message log at `source`, including partial days.

    Undecodable messages are written to the store's quarantine table. With `forgiving`, a repair is attempted first;
    with `strict`, they raise `UndecodableMessage` and nothing is modified. `options` are passed to the source.
    Readers see the old store until the rebuild completes. Returns the rebuilt store's contents.
    """
    messages = decode(
        ensure_parallelism(
            read_message_log(spark, source, catalog.topics, file_format, **options)
        )
    )
    series_store = SeriesStore(spark, store)
    # Partition by reason and topic so the quarantine and meter steps scan only the few rows they need.
    with staged(
        repair(messages) if forgiving else messages, "decoded", ["reason", "topic"]
    ) as decoded:
        if strict and (
            first_failure := find_first_undecodable(decoded).orderBy(*LOG_KEYS).first()
        ):
            raise UndecodableMessage(*first_failure)
        quarantine_table(spark, store).replace(undecodable(decoded))
        series_store.rebuild(
            build_all_points(select_decoded_readings(decoded), catalog),
            origin="rebuild",
        )
    return series_store.read()
