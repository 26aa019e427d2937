"""Queries that replay a table through a streaming job, restarting the job after every batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterflow.jobs.maintenance import import_write_log
from meterflow.operators.lateness import ON_TIME
from meterflow.session import new_work_path
from meterflow.sources import inputs
from meterflow.sources.catalog import RAW, Catalog
from meterflow.sources.series_store import POINT_KEYS, SeriesStore
from meterflow.streaming import daily, monitors, per_reading, presence, telemetry
from meterflow.streaming.job import StreamJob
from meterflow.streaming.replay import replay, replay_readings


def _replay_readings(
    spark: SparkSession, data_dir: str, job_cls: type[StreamJob]
) -> DataFrame:
    work_dir = new_work_path(spark, job_cls.__name__)
    return replay_readings(
        inputs.readings(spark, data_dir),
        job_cls(spark, f"{work_dir}/output", f"{work_dir}/checkpoint"),
    )


def _replay_messages(
    spark: SparkSession,
    data_dir: str,
    job_cls: type[telemetry.StoreJob],
    store_path: str,
    strict: bool = False,
) -> DataFrame:
    catalog = Catalog.read(spark, data_dir)
    checkpoint_dir = new_work_path(spark, "checkpoint")

    def start_query(input_dir: str) -> StreamingQuery:
        return job_cls(spark, catalog, store_path, checkpoint_dir, strict=strict).watch(
            input_dir
        )

    replay(inputs.messages(spark, data_dir), "seq", start_query)
    return SeriesStore(spark, store_path).read()


def telemetry_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job, which consumes all topics and updates every site's raw and derived series."""
    store_path = new_work_path(spark, "store")
    return _replay_messages(spark, data_dir, telemetry.Telemetry, store_path).select(
        *POINT_KEYS, "value"
    )


def telemetry_strict_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job with strict validation: nothing after a log's first undecodable message is stored."""
    store_path = new_work_path(spark, "store")
    return _replay_messages(
        spark, data_dir, telemetry.Telemetry, store_path, strict=True
    ).select(*POINT_KEYS, "value")


def raw_archive_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every incoming reading into the existing raw archive at its event time."""
    store_path = new_work_path(spark, "archive")
    import_write_log(
        inputs.writes(spark, data_dir).filter(F.col("tier") == RAW),
        SeriesStore(spark, store_path),
        loads=1,
    )
    return _replay_messages(spark, data_dir, telemetry.RawArchive, store_path).select(
        *POINT_KEYS, "value", "origin"
    )


def stream_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each sensor's daily total or mean once its day closes, dropping readings that arrive later."""
    return _replay_readings(spark, data_dir, daily.DailyRollup)


def stream_water_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily water totals, updating them with late readings for up to three days."""
    return _replay_readings(spark, data_dir, daily.WaterTotals)


def stream_leak_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit the daily leak balances once their slowest input topic has advanced past midnight."""
    return _replay_readings(spark, data_dir, daily.LeakBalance)


def stream_late_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify readings as on time, accepted late or rejected, and return those that are not on time."""
    return _replay_readings(spark, data_dir, per_reading.LateRouting).filter(
        F.col("status") != ON_TIME
    )


def stream_meter_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit usage deltas from cumulative meters as their readings arrive."""
    return _replay_readings(spark, data_dir, per_reading.MeterDifferences)


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings that a gateway resent within a day."""
    return _replay_readings(spark, data_dir, per_reading.ResendFilter)


def stream_sensor_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each sensor's latest value and flag sensors that have not reported for two days."""
    return _replay_readings(spark, data_dir, monitors.SensorStatus)


def stream_sliding_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each site's energy usage over a four-hour window that slides hourly."""
    return _replay_readings(spark, data_dir, monitors.SlidingLoad)


def stream_overheat_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert at 28 °C and clear it at 26 °C, per thermometer."""
    return _replay_readings(spark, data_dir, monitors.OverheatAlerts)


def stream_motion_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group motion events into occupancy sessions per site."""
    return _replay_readings(spark, data_dir, presence.MotionSessions)


def stream_water_without_motion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag water usage with no motion at the site in the hour before or after."""
    return _replay_readings(spark, data_dir, presence.WaterWithoutMotion)
