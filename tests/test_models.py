"""Model tests on a synthetic network with known ground truth and on held-out hours of an export."""

from __future__ import annotations

import math
import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from stationlake.models import faults, forecast, imputation, labels, profiles
from stationlake.models.fitting import TRAINING_CUTOFF
from stationlake.plans.series import compute_hourly_means
from stationlake.sources import exports
from tests.comparing import assert_same_rows, collect_tuples
from tests.made_up import INF, NAN, parse_utc, make_dataframe, point, make_reading

NEW_STATION_ID = 11
PEAK_HOURS = (8, 14, 21)


@pytest.fixture(scope="module")
def network():
    """Readings for twelve stations of three site types with shared weather. The last station has no training data."""
    rng, rows, weather = random.Random(11), [], 0.0
    for hour in range(24 * 26):
        time, weather = parse_utc("2024-12-12") + timedelta(
            hours=hour
        ), 0.98 * weather + rng.gauss(0, 0.05)
        for station in range(NEW_STATION_ID + (time >= TRAINING_CUTOFF)):
            cycle = 1 + 0.6 * math.cos(
                (time.hour - PEAK_HOURS[station % 3]) * math.pi / 12
            )
            no2, pm10, o3 = (
                base * math.exp(weather + rng.gauss(0, 0.1))
                for base in (30 * cycle, 25, 50)
            )
            pm25 = pm10 * (0.4 + station / 40) * rng.gauss(1, 0.04)
            label = "Poor" if no2 > 45 or pm10 > 35 else "Fair" if no2 > 25 else "Good"
            measures = {
                "no2": no2,
                "pm10": pm10,
                "pm25": pm25,
                "o3": o3,
                "so2": o3 / 10 + pm25 / 10,
                "co": pm10 / 100,
            }
            location = point(40 + station / 1000, 0.5)
            rows.append(
                make_reading(
                    station, time, calidad_am=label, geo_point_2d=location, **measures
                )
            )
    edge_cases = [
        make_reading(50, "2025-01-02"),
        make_reading(50, None, "2025-01-02", no2=1.0),
        make_reading(51, "2025-01-02", pm10=0.0),
    ]
    return (
        rows
        + rows[:50]
        + edge_cases
        + [
            make_reading(52, time, no2=NAN, pm10=INF)
            for time in ("2024-12-20", "2025-01-02")
        ]
    )


@pytest.fixture(params=["made_up", "export"])
def readings(request, spark, network, data_root):
    return (
        make_dataframe(spark, network)
        if request.param == "made_up"
        else exports.read_readings(spark, str(data_root / "sf0.01"))
    )


def test_imputation_beats_training_mean_baseline(readings):
    hourly_df = compute_hourly_means(readings, "pm10", "pm25").where("pm10 IS NOT NULL")
    [(training_mean,)] = collect_tuples(
        hourly_df.where(F.col("fecha_hora") < TRAINING_CUTOFF), "avg(pm25)"
    )
    [(row_count, valid_count, mae, baseline_mae)] = collect_tuples(
        imputation.impute_pm25(readings),
        "count(*)",
        "count_if(estimated_pm25 BETWEEN 0 AND 1000)",
        "avg(abs(estimated_pm25 - measured_pm25))",
        f"avg(abs({training_mean} - measured_pm25))",
    )
    assert (
        row_count
        == valid_count
        == hourly_df.where(F.col("fecha_hora") >= TRAINING_CUTOFF).count()
    )
    assert mae <= 0.8 * baseline_mae


def test_imputation_ignores_pm25_after_training_cutoff(spark, network):
    readings = make_dataframe(spark, network)
    masked_df = readings.withColumn(
        "pm25", F.when(F.col("fecha_carg") < TRAINING_CUTOFF, F.col("pm25"))
    )
    assert_same_rows(
        *(
            imputation.impute_pm25(df).drop("measured_pm25")
            for df in (readings, masked_df)
        )
    )


def test_forecast_beats_persistence_baseline(readings):
    origins_df = compute_hourly_means(readings, "no2").where(
        F.col("no2").isNotNull() & (F.col("fecha_hora") >= TRAINING_CUTOFF)
    )
    [(row_count, valid_count, mae, baseline_mae)] = collect_tuples(
        forecast.forecast_no2(readings),
        "count(*)",
        "count_if(forecast_no2 BETWEEN 0 AND 2000)",
        "avg(abs(forecast_no2 - actual_no2))",
        "avg(abs(origin_no2 - actual_no2))",
    )
    assert row_count == valid_count == origins_df.count()
    assert mae <= 0.85 * baseline_mae


def test_forecast_does_not_leak_future_measurements(spark, network):
    readings = make_dataframe(spark, network)
    change_time = parse_utc("2025-01-01 02:00")
    altered_df = readings.withColumn(
        "no2", F.when(F.col("fecha_carg") < change_time, F.col("no2")).otherwise(400.0)
    )
    forecasts = (
        forecast.forecast_no2(df).where(F.col("origin_hour") < change_time)
        for df in (readings, altered_df)
    )
    assert_same_rows(*(df.drop("actual_no2") for df in forecasts))


def test_label_prediction_beats_majority_class_baseline(readings):
    training_df = readings.where(F.col("fecha_carg") < TRAINING_CUTOFF)
    [(majority_label, training_labels)] = collect_tuples(
        training_df, "mode(calidad_am)", "collect_set(calidad_am)"
    )
    predictions = labels.predict_labels(readings).toPandas()
    labelled = predictions.dropna(subset="calidad_am")
    assert (
        len(predictions)
        == readings.where(F.col("fecha_carg") >= TRAINING_CUTOFF).count()
    )
    assert set(predictions.predicted) <= set(training_labels)
    assert (labelled.predicted == labelled.calidad_am).mean() >= (
        labelled.calidad_am == majority_label
    ).mean() + 0.25


def test_rare_labels_are_learned_at_high_cardinality(spark):
    def make_labelled_reading(label_id, time):
        return make_reading(
            1, time, no2=float(label_id), calidad_am=f"label {label_id}"
        )

    training_rows = [
        make_labelled_reading(label_id, "2024-12-01")
        for label_id in range(104)
        for _ in range(20 if label_id < 99 else 2)
    ]
    holdout_rows = [
        make_labelled_reading(label_id, "2025-01-02") for label_id in range(104)
    ]
    assert collect_tuples(
        labels.predict_labels(make_dataframe(spark, training_rows + holdout_rows)),
        "count_if(predicted = calidad_am)",
    ) == [(104,)]


def test_models_handle_empty_training_set(spark):
    rows = [
        make_reading(
            1, f"2025-01-02 0{hour}:00", no2=1.0 + hour, pm10=2.0, calidad_am="Good"
        )
        for hour in (0, 6)
    ]
    readings = make_dataframe(spark, rows)
    assert (
        collect_tuples(imputation.impute_pm25(readings), "estimated_pm25")
        == [(None,)] * 2
    )
    assert collect_tuples(labels.predict_labels(readings), "predicted") == [(None,)] * 2
    assert collect_tuples(
        forecast.forecast_no2(readings), "forecast_no2", "actual_no2"
    ) == [(1.0, 7.0), (7.0, None)]
    assert profiles.cluster_profiles(readings).isEmpty()


def test_models_fit_constant_training_data(spark):
    times = [parse_utc("2024-12-31") + timedelta(hours=hour) for hour in range(25)]
    values = {"no2": 0.1, "pm10": 0.0, "pm25": 0.0, "calidad_am": "Good"}
    readings = make_dataframe(
        spark,
        [make_reading(station, time, **values) for station in (1, 2) for time in times],
    )
    assert (
        collect_tuples(imputation.impute_pm25(readings), "estimated_pm25")
        == [(0.0,)] * 2
    )
    assert (
        collect_tuples(labels.predict_labels(readings), "predicted") == [("Good",)] * 2
    )
    assert (
        collect_tuples(forecast.forecast_no2(readings), "round(forecast_no2, 6)")
        == [(0.1,)] * 2
    )
    assert (
        collect_tuples(profiles.cluster_profiles(readings), "cluster", "distance")
        == [(0, 0.0)] * 2
    )


def test_stations_are_assigned_to_nearest_centroid(readings):
    clustered = (
        profiles.cluster_profiles(readings)
        .join(profiles.compute_daily_profiles(readings), "id_estacion")
        .toPandas()
    )
    vectors = np.stack(clustered.profile)
    centroids = np.stack(
        [vectors[clustered.cluster == cluster].mean(axis=0) for cluster in range(3)]
    )
    distances = np.linalg.norm(vectors[:, None] - centroids, axis=2)
    assert list(distances.argmin(axis=1)) == list(clustered.cluster)
    assert list(distances.min(axis=1)) == pytest.approx(list(clustered.distance))
    assert (clustered.distance**2).sum() <= 0.8 * (
        (vectors - vectors.mean(axis=0)) ** 2
    ).sum()


def test_clusters_recover_site_types(spark, network):
    assert (
        len(
            set(
                collect_tuples(
                    profiles.cluster_profiles(make_dataframe(spark, network)),
                    "id_estacion % 3",
                    "cluster",
                )
            )
        )
        == 3
    )


def test_detects_injected_faults_and_ignores_network_wide_pollution(spark, network):
    injected_faults = {
        (1, 15, "no2", "frozen"): lambda value, hour: 30.0,
        (2, 16, "pm25", "shifted"): lambda value, hour: value * 6,
        (3, 17, "o3", "implausible"): lambda value, hour: -999.0 if hour < 8 else value,
        (4, 18, "pm10", "dropout"): lambda value, hour: None,
        (5, 19, "pm10", "spike"): lambda value, hour: 300.0 if hour == 3 else value,
        (6, 20, "so2", "implausible"): lambda value, hour: -999.0,
        (7, 20, "co", "implausible"): lambda value, hour: 9999.0,
        (8, 21, "co", "shifted"): lambda value, hour: value * 2,
    }
    rows = [
        dict(row)
        for row in network
        if row["fecha_carg"] and row["objectid"] <= NEW_STATION_ID
    ]
    for row in rows:
        time = row["fecha_carg"]
        if time.day == 22:
            row["pm25"] *= 6
        for (station, day, pollutant, _), corrupt in injected_faults.items():
            if (row["objectid"], time.day) == (station, day):
                row[pollutant] = corrupt(row[pollutant], time.hour)
    rows.append(make_reading(50, "2025-01-02"))
    scores_df = faults.compute_fault_scores(make_dataframe(spark, rows))
    scores = collect_tuples(
        scores_df, "id_estacion", "day(fecha)", "pollutant", "symptom", "score"
    )
    assert len(scores) == len(
        {(row["objectid"], row["fecha_carg"].date()) for row in rows}
    )
    assert all(0 <= result[4] <= 1 for result in scores)
    assert {result[:4] for result in scores if result[4] >= 0.5} == set(injected_faults)


def test_drift_is_flagged_only_for_drifting_sensor(spark, network):
    gain = F.when(
        F.col("objectid") == 6, 1 + F.datediff("fecha_carg", F.lit("2024-12-12")) / 18
    ).otherwise(1)
    readings = make_dataframe(spark, network).withColumn("pm25", F.col("pm25") * gain)
    drift_df = faults.compute_fault_scores(readings).where("symptom = 'drift'")
    assert collect_tuples(
        drift_df.groupBy("id_estacion", "pollutant").agg(F.day(F.max("fecha")))
    ) == [(6, "pm25", 6)]
