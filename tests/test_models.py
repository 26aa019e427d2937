"""Tests for the ML models: accuracy on held-out data, absence of data leakage, and edge-case handling."""

import math
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from meterflow.models import anomalies, imputation, leaks, load, occupancy
from meterflow.operators.readings import (
    SENSOR_KEYS,
    apply_corrections,
    filter_valid_readings,
)
from meterflow.operators.usage import compute_hourly_load
from meterflow.plans.learning import queries
from meterflow.sources import inputs
from tests.helpers import (
    assert_same_rows,
    at,
    make_df,
    make_log,
    march,
    march_day,
    make_readings_df,
    collect_rows,
)
from tests.odd_tables import HOUR

TRAIN_TEST_SPLIT_HOUR = queries.FIRST_SCORED_HOUR


@pytest.fixture(scope="module")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


def _compute_roc_auc(scored_df, label_col, score_col) -> float:
    pdf = scored_df.select(label_col, score_col).dropna().toPandas()
    positives = pdf[label_col].sum()
    negatives = (~pdf[label_col]).sum()
    return (
        pdf[score_col].rank()[pdf[label_col]].sum() - positives * (positives + 1) / 2
    ) / (positives * negatives)


def test_forecast_beats_site_mean_baseline(spark, sample_dir):
    history_df = compute_hourly_load(inputs.readings(spark, sample_dir)).where(
        F.col("hour_start") < TRAIN_TEST_SPLIT_HOUR
    )
    site_means = history_df.groupBy("site_id").agg(F.avg("load_wh").alias("mean_wh"))
    pdf = (
        queries.hourly_load_forecast(spark, sample_dir)
        .join(site_means, "site_id")
        .toPandas()
    )
    assert (pdf.groupby("site_id").size() == 168).all()
    assert (pdf.actual_wh - pdf.forecast_wh).abs().sum() < 0.5 * (
        pdf.actual_wh - pdf.mean_wh
    ).abs().sum()


def test_forecast_requires_one_day_of_history_and_ignores_future_readings(spark):
    readings = make_readings_df(
        spark,
        make_log(
            "hvac",
            "HVAC1",
            [
                (TRAIN_TEST_SPLIT_HOUR + hour * HOUR, 5.0 if hour < 0 else 900.0)
                for hour in range(-24, 200)
            ],
        ),
        make_log(
            "hvac",
            "HVAC1",
            [(TRAIN_TEST_SPLIT_HOUR - hour * HOUR, -5.0) for hour in range(1, 25)],
            site_id=2,
        ),
        make_log(
            "hvac",
            "HVAC1",
            [(TRAIN_TEST_SPLIT_HOUR - hour * HOUR, 5.0) for hour in range(24)],
            site_id=3,
        ),
    )
    forecast = load.forecast_hourly_load(
        readings, make_df(spark, inputs.SITES_SCHEMA, []), TRAIN_TEST_SPLIT_HOUR
    )
    forecast_hours = [TRAIN_TEST_SPLIT_HOUR + hour * HOUR for hour in range(168)]
    assert collect_rows(forecast) == [(1, hour, 900, 5) for hour in forecast_hours] + [
        (2, hour, None, 0) for hour in forecast_hours
    ]


def test_leak_classifier_meets_auc_threshold_on_held_out_inspections(spark, sample_dir):
    assert (
        _compute_roc_auc(
            queries.leak_classifier(spark, sample_dir), "leak_found", "leak_probability"
        )
        > 0.85
    )


def test_injected_leaks_outscore_normal_days_despite_invalid_and_duplicate_rows(spark):
    rng, rows, inspections = random.Random(8), [], []
    for site in range(1, 7):
        leak_by_day = {day: rng.random() < 0.3 for day in range(4, 28)}
        meter_deltas = [
            rng.uniform(105, 115) * (1.6 if has_leak else 1)
            for has_leak in leak_by_day.values()
        ]
        rows += make_log(
            "totalwater",
            "Wtot",
            [(march(day), sum(meter_deltas[: day - 4], 0.0)) for day in range(4, 29)],
            site,
        )
        usage_entries = [
            (march(day, "12:00"), value)
            for day in leak_by_day
            for value in (60.0, math.nan, 40.0, None)
        ]
        rows += make_log("water", "W1", usage_entries, site)
        inspections += [
            (100 * site + day, site, "water", march_day(day), leak_by_day[day], None)
            for day in leak_by_day
        ] * 2
    scores = leaks.score_inspections(
        make_df(spark, inputs.INSPECTIONS_SCHEMA, inspections),
        make_readings_df(spark, rows),
        march_day(22),
    )
    assert _compute_roc_auc(scores, "leak_found", "leak_probability") == 1


def test_leak_scores_ignore_future_readings_and_held_out_labels(spark, odd_dir):
    inspections = inputs.read_inspections(spark, odd_dir)
    readings = inputs.readings(spark, odd_dir)
    split_day = march_day(22)
    inspections_to_date = inspections.where(F.col("inspected_on") <= split_day)
    flipped_labels_df = inspections_to_date.withColumn(
        "leak_found", F.col("leak_found") == (F.col("inspected_on") < split_day)
    )
    baseline_scores = leaks.score_inspections(inspections_to_date, readings, split_day)
    perturbed_scores = leaks.score_inspections(
        flipped_labels_df, readings.where(F.col("ts") <= march(23)), split_day
    )
    assert_same_rows(
        *(
            collect_rows(scores, "inspection_id", "leak_probability")
            for scores in (baseline_scores, perturbed_scores)
        )
    )


@pytest.mark.parametrize(
    "known", ["leak_found", "false"], ids=["one class", "no training"]
)
def test_scores_every_inspection_with_single_class_or_empty_training_set(
    spark, odd_dir, known
):
    inspections = inputs.read_inspections(spark, odd_dir).where(
        f"inspected_on >= '2024-03-22' OR {known}"
    )
    scores = leaks.score_inspections(
        inspections, inputs.readings(spark, odd_dir), march_day(22)
    )
    expected_df = inspections.where(
        "inspected_on >= '2024-03-22' AND utility IN ('energy', 'water')"
    ).distinct()
    columns = scores.drop("leak_probability").columns
    assert collect_rows(
        scores.where("leak_probability BETWEEN 0 AND 1"), *columns
    ) == collect_rows(expected_df, *columns)


def test_occupancy_classifier_meets_auc_threshold_on_held_out_hours(spark, sample_dir):
    assert (
        _compute_roc_auc(
            queries.occupancy_classifier(spark, sample_dir), "occupied", "probability"
        )
        > 0.8
    )


def test_occupancy_model_generalises_to_larger_site_without_motion_sensors(spark):
    rng = random.Random(9)
    hours = [TRAIN_TEST_SPLIT_HOUR + hour * HOUR for hour in range(-200, 48)]
    occupied_by_hour = {hour: rng.random() < 0.3 for hour in hours}
    usage_entries = [
        (hour, rng.uniform(9, 11) * (3 if occupied_by_hour[hour] else 1))
        for hour in hours
    ]
    readings = make_readings_df(
        spark,
        make_log(
            "electrical",
            "MiAC1",
            [
                *usage_entries,
                (TRAIN_TEST_SPLIT_HOUR, math.inf),
                (TRAIN_TEST_SPLIT_HOUR, None),
            ],
        ),
        make_log(
            "motion", "Mov1", [(hour, float(occupied_by_hour[hour])) for hour in hours]
        ),
        make_log(
            "electrical",
            "MiAC1",
            [(hour, 50 * value) for hour, value in usage_entries],
            site_id=2,
        ),
    )
    scores = occupancy.estimate_presence(
        readings, make_df(spark, inputs.SITES_SCHEMA, []), TRAIN_TEST_SPLIT_HOUR
    ).where("site_id = 2")
    assert [
        probability > 0.5
        for _, probability in collect_rows(scores, "hour_start", "probability")
    ] == [*occupied_by_hour.values()][200:]


def test_occupancy_model_ignores_held_out_motion_and_scores_unlabelled_sites(
    spark, odd_dir
):
    readings = inputs.readings(spark, odd_dir)
    sites = inputs.sites(spark, odd_dir)
    baseline_scores = occupancy.estimate_presence(
        readings, sites, TRAIN_TEST_SPLIT_HOUR
    )
    masked_readings = readings.where(
        (F.col("topic") != "motion") | (F.col("ts") < TRAIN_TEST_SPLIT_HOUR)
    )
    masked_scores = occupancy.estimate_presence(
        masked_readings, sites, TRAIN_TEST_SPLIT_HOUR
    )
    assert_same_rows(
        *(
            collect_rows(scores, "site_id", "hour_start", "probability")
            for scores in (baseline_scores, masked_scores)
        )
    )
    assert all(
        0 <= probability <= 1
        for (probability,) in collect_rows(baseline_scores, "probability")
    )
    assert collect_rows(
        baseline_scores.where("occupied IS NULL").select("site_id").distinct()
    ) == [(3,)]


def test_injected_anomalies_rank_above_low_usage_weekends(spark, either_plan):
    rng, rows = random.Random(6), []
    anomaly_multipliers = {(2, 13, "water"): 4.0, (3, 16, "electrical"): 3.0}
    for site in range(1, 5):
        for topic, base_usage in (
            ("electrical", 900 * site),
            ("hvac", 400 * site),
            ("water", 60),
        ):
            for day in range(4, 32):
                normal_usage = (
                    base_usage
                    * (0.3 if march_day(day).weekday() >= 5 else 1)
                    * rng.uniform(0.95, 1.05)
                )
                value = normal_usage * anomaly_multipliers.get((site, day, topic), 1)
                rows += make_log(
                    topic, "any", [(march(day, "12:00"), value)], site, day
                )
    single_day_log = make_log(
        "thermo", "TH1", [(march(4), 21.0), (march(5), math.nan)], site_id=9
    )
    ranked_df = anomalies.rank_anomalous_days(
        make_readings_df(spark, rows, single_day_log),
        make_df(spark, inputs.SITES_SCHEMA, []),
    )
    days = collect_rows(
        ranked_df, "fleet_rank", "site_id", "day", "main_factor", "score"
    )
    assert {
        (site, day.day, factor) for _, site, day, factor, _ in days[:2]
    } == anomaly_multipliers.keys()
    assert days[1][-1] > 3 * days[2][-1] and days[-1][1::3] == (9, 0)
    assert [row[0] for row in days] == pd.Series([row[-1] for row in days]).rank(
        method="min", ascending=False
    ).tolist()
    assert len(days) == 4 * 28 + 1


def test_imputation_beats_device_mean_baseline_on_masked_readings(spark, sample_dir):
    readings = inputs.readings(spark, sample_dir)
    is_masked = F.col("sensor").isin("MiAC1", "HVAC2", "W1") & F.col("ts").between(
        march(19), march(20, "12:00")
    )
    observed_df = readings.where(~is_masked)
    pdf = (
        imputation.impute_missing_readings(observed_df, inputs.sites(spark, sample_dir))
        .join(
            apply_corrections(filter_valid_readings(readings.where(is_masked))),
            [*SENSOR_KEYS, "ts"],
            "right",
        )
        .join(
            filter_valid_readings(observed_df)
            .groupBy(*SENSOR_KEYS)
            .agg(F.avg("value").alias("average")),
            list(SENSOR_KEYS),
        )
        .toPandas()
    )
    assert pdf.estimate.notna().mean() > 0.9
    pdf = pdf.dropna()
    assert (pdf.estimate - pdf.value).abs().sum() < 0.5 * (
        pdf.average - pdf.value
    ).abs().sum()
    assert pdf.estimate.sum() == pytest.approx(pdf.value.sum(), rel=0.1)


def test_imputation_uses_meter_to_distinguish_missing_data_from_zero_usage(
    spark, either_plan
):
    slot_usage_by_day = {day: 0.0 if day == 7 else 10.0 for day in range(4, 12)}
    device_entries = [
        (march(day) + slot * 6 * HOUR, slot_usage_by_day[day])
        for day in slot_usage_by_day
        if day not in (5, 7)
        for slot in range(4)
    ]
    meter_entries = [
        (
            march(day),
            5
            * sum(
                value
                for usage_day, value in slot_usage_by_day.items()
                if usage_day < day
            ),
        )
        for day in range(4, 13)
    ]
    invalid_rows = make_log(
        "hvac", "HVAC1 ", [(march(4), 1.0), (march(9), 1.0)], first_seq=100
    )
    clock_fault_rows = make_log(
        "hvac", "HVAC1", [(march(30), 1.0), (None, 1.0)], first_seq=200
    )
    invalid_rows += [row | {"received_at": march(9)} for row in clock_fault_rows]
    readings = make_readings_df(
        spark,
        make_log("hvac", "HVAC1", device_entries),
        make_log("totalenergy", "Etot", meter_entries),
        invalid_rows,
    )

    estimates = imputation.impute_missing_readings(
        readings, make_df(spark, inputs.SITES_SCHEMA, [])
    )
    imputed_rows = collect_rows(estimates, "ts", "basis", "estimate")
    assert [row[:2] for row in imputed_rows] == [
        (march(day) + slot * 6 * HOUR, "meter") for day in (5, 7) for slot in range(4)
    ]
    assert [row[2] for row in imputed_rows] == pytest.approx([10] * 4 + [0] * 4)


def _make_six_hourly_readings(slots):
    return [(march(4) + slot * 6 * HOUR, 10.0) for slot in slots]


def test_imputes_trailing_outages_and_sparse_devices_but_not_delivered_readings(spark):
    late_rows = [
        row | {"received_at": march(25)}
        for row in make_log(
            "hvac", "HVAC2", _make_six_hourly_readings([7]), first_seq=900
        )
    ]
    readings = make_readings_df(
        spark,
        make_log("hvac", "HVAC1", _make_six_hourly_readings(range(20))),
        make_log(
            "hvac",
            "HVAC2",
            _make_six_hourly_readings(slot for slot in range(40) if slot != 7),
            first_seq=100,
        ),
        late_rows,
        make_log("hvac", "hvac2", _make_six_hourly_readings([3]), first_seq=200),
        make_log("electrical", "MiAC1", _make_six_hourly_readings(range(0, 33, 3))),
        make_log(
            "totalenergy", "Etot", [(march(day), 150.0 * day) for day in range(4, 15)]
        ),
    )
    estimates = imputation.impute_missing_readings(
        readings, make_df(spark, inputs.SITES_SCHEMA, [])
    )
    per_device_df = estimates.groupBy("sensor", "basis").agg(
        F.count("*").alias("slots"), F.min("ts").alias("first")
    )
    assert collect_rows(per_device_df) == [
        ("HVAC1", "meter", 20, march(9)),
        ("MiAC1", "sparse", 29, march(4, "06:00")),
    ]


def test_imputes_hot_key_device_from_hourly_medians_across_slices(spark, cluster_like):
    # Monday to Friday with Wednesday missing, so each hour's values are 1, 2, 4 and 100 times the hour of day.
    scale_by_day = {4: 1.0, 5: 2.0, 7: 4.0, 8: 100.0}
    entries = [
        (march(day) + hour * HOUR, hour * scale)
        for day, scale in scale_by_day.items()
        for hour in range(24)
    ]
    readings = make_readings_df(spark, make_log("hvac", "HVAC1", entries))
    estimates = imputation.impute_missing_readings(
        readings, make_df(spark, inputs.SITES_SCHEMA, [])
    )
    assert collect_rows(estimates, "ts", "estimate") == [
        (march(6) + hour * HOUR, 3.0 * hour) for hour in range(24)
    ]


def test_clock_fault_days_rank_last_and_day_with_missing_topic_ranks_first(spark):
    timestamps = [
        march(day) + slot * 6 * HOUR for day in range(4, 25) for slot in range(4)
    ]
    clock_fault_rows = make_log(
        "hvac",
        "HVAC1",
        [(at("1969-12-31 23:00"), 1.0), (at("2024-06-01"), 9e9)],
        first_seq=900,
    )
    readings = make_readings_df(
        spark,
        make_log("hvac", "HVAC1", [(ts, 100.0) for ts in timestamps]),
        make_log("water", "W1", [(ts, 5.0) for ts in timestamps if ts.day != 13]),
        [row | {"received_at": march(9)} for row in clock_fault_rows],
    )
    ranked_df = anomalies.rank_anomalous_days(
        readings, make_df(spark, inputs.SITES_SCHEMA, [])
    )
    days = collect_rows(
        ranked_df, "fleet_rank", "day", "clock_fault", "coverage", "main_factor"
    )
    assert days[0] == (1, march_day(13), False, 0.5, "water")
    assert [(rank, day.year, fault) for rank, day, fault, *_ in days[-2:]] == [
        (22, 1969, True),
        (22, 2024, True),
    ]
