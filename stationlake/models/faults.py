"""Sensor fault scoring for each station-day, across the station's six sensors.

No labelled faults are available, so each sensor's baseline is estimated from its own history, using
medians for robustness to faulty days. A symptom's score measures how far a day deviates from that
baseline, on the scale of robust standard deviations:

``implausible``
    error codes, negative values and NaN among the reported values;
``frozen``
    six-hour blocks with a constant value, scored higher the rarer they are on the sensor's other days;
``spike``
    an unusually high peak relative to the daily mean;
``shifted``
    a daily level that deviates from both neighbouring stations and the station's other pollutants.
    Weather also affects the neighbours, and a local source the other pollutants, so neither is a fault;
``drift``
    the same deviation for the trailing week's level, compared with the sensor's first week;
``dropout``
    no values from a sensor that usually reports them, while the station is still reporting.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationlake.functions.measures import plausible
from stationlake.functions.periods import count_slots, hour_number
from stationlake.plans.series import filter_dated
from stationlake.reports.spatial import NEIGHBOUR_RADIUS_KM, compute_with_neighbourhoods
from stationlake.schema import MEASURES
from stationlake.sources import exports

# log1p scales: levels are compared as ratios, except near these values. CO is in milligrams, the rest in micrograms.
_NEGLIGIBLE, _NEGLIGIBLE_CO = 1.0, 0.02

# The symptom score at which the overall score reaches 0.5, and the symptom score of a definite fault.
SUSPICIOUS, CERTAIN = 4.0, 12.0

# Scales a median absolute deviation to the standard deviation of a normal distribution.
_MAD_TO_STDDEV = 1.4826
# Noise floors: even for a very stable sensor, a level must change by 40 percent or a peak must double to be flagged.
# A daily peak is the maximum of many values, so its distribution has a long upper tail even without faults.
_LEVEL_NOISE = math.log(1.4) / SUSPICIOUS
_PEAK_NOISE = math.log(2) / SUSPICIOUS

# Prior probability that a sensor flatlines for a six-hour block.
_FLATLINE_PRIOR = 0.02

_SENSOR_KEY = ("id_estacion", "pollutant")


def _compute_daily_sensor_features(readings: DataFrame) -> DataFrame:
    """Compute daily features per sensor. ``level`` and ``peak`` are log-scaled and require 12 hours of data."""

    def aggregate_quarter(measure: str) -> Column:
        value = plausible(measure)
        return F.struct(
            F.count(measure).alias("sent"),
            F.count(value).alias("fit"),
            F.sum(value).alias("total"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
            count_slots(F.when(value.isNotNull(), F.col("hour"))).alias("hours"),
        ).alias(measure)

    def log_transform(value: Column) -> Column:
        return F.log1p(
            value
            / F.when(F.col("pollutant") == "co", _NEGLIGIBLE_CO).otherwise(_NEGLIGIBLE)
        )

    return (
        filter_dated(readings)
        .withColumn("hour", F.pmod(hour_number("fecha_carg"), F.lit(24)))
        .groupBy(
            "id_estacion", F.to_date("fecha_carg").alias("fecha"), F.expr("hour div 6")
        )
        .agg(F.count("*").alias("rows"), *map(aggregate_quarter, MEASURES))
        .unpivot(["id_estacion", "fecha", "rows"], MEASURES, "pollutant", "quarter")
        .select("*", "quarter.*")
        .groupBy("id_estacion", "fecha", "pollutant")
        .agg(
            F.expr("sum(sent) / sum(rows) AS sent"),
            F.expr("1 - try_divide(sum(fit), sum(sent)) AS unfit"),
            F.expr("count_if(hours >= 5) AS quarters"),
            F.expr("count_if(hours >= 5 AND low = high) AS flat"),
            log_transform(
                F.expr("if(sum(hours) >= 12, sum(total) / sum(fit), NULL)")
            ).alias("level"),
            F.max("high").alias("high"),
        )
        .withColumn("peak", log_transform(F.col("high")) - F.col("level"))
    )


def _with_spatial_excess(readings: DataFrame, radius_km: float) -> DataFrame:
    """Return sensor-days with ``excess`` over the neighbour median (network median if fewer than two neighbours)."""
    daily_df, neighbourhoods = compute_with_neighbourhoods(
        readings, _compute_daily_sensor_features(readings), radius_km
    )
    group_cols = ["fecha", "pollutant"]
    local_df = (
        neighbourhoods.medians(
            daily_df.filter("level IS NOT NULL"), group_cols, "level"
        )
        .filter("neighbours >= 2")
        .drop("level")
    )
    # Small enough to broadcast: six rows per calendar date.
    network_df = F.broadcast(
        daily_df.groupBy(*group_cols).agg(
            F.percentile_approx("level", 0.5).alias("network_median")
        )
    )
    joined_df = daily_df.join(network_df, group_cols).join(
        local_df, ["id_estacion", *group_cols], "left"
    )
    return joined_df.withColumn(
        "excess", F.col("level") - F.coalesce("median", "network_median")
    )


def _sensor_median(trait: Column | str) -> Column:
    return F.median(trait).over(Window.partitionBy(*_SENSOR_KEY))


def _centre_features(daily_df: DataFrame) -> DataFrame:
    """Median-centre ``excess`` and ``peak`` per sensor. Add ``imbalance``: excess minus the other pollutants' mean."""
    excess = F.col("excess")
    day_window = Window.partitionBy("id_estacion", "fecha")
    mean_other_excess = F.try_divide(
        F.sum(excess).over(day_window) - excess, F.count(excess).over(day_window) - 1
    )
    centred_df = daily_df.withColumns(
        {name: F.col(name) - _sensor_median(name) for name in ("excess", "peak")}
    )
    return centred_df.withColumn("imbalance", excess - mean_other_excess)


def _robust_z_score(trait: str, noise_floor: float) -> Column:
    return F.col(trait) / F.greatest(
        _sensor_median(F.abs(trait)) * _MAD_TO_STDDEV, F.lit(noise_floor)
    )


def _drift(trait: str) -> Column:
    """Score the change from the first week's median to the trailing week's, once the weeks no longer overlap."""
    week_window = Window.partitionBy(*_SENSOR_KEY).orderBy("age").rangeBetween(-6, 0)
    rolling_median = F.percentile_approx(trait, 0.5).over(week_window)
    has_history = (F.col("age") >= 13) & (F.count(trait).over(week_window) >= 4)
    return F.when(
        has_history,
        F.abs(rolling_median - _sensor_median(F.when(F.col("age") < 7, F.col(trait))))
        / _LEVEL_NOISE,
    )


def _frozen_sensor_score() -> Column:
    """Score flatlines against their rate on other non-flat days, as low-resolution sensors often flatline by chance."""
    has_variation = F.col("flat") < F.col("quarters")
    window = Window.partitionBy(*_SENSOR_KEY)
    flat, quarters = (
        F.when(has_variation, F.col(name)).otherwise(0) for name in ("flat", "quarters")
    )
    probability = (F.sum(flat).over(window) - flat + _FLATLINE_PRIOR) / (
        F.sum(quarters).over(window) - quarters + 1
    )
    return F.sqrt(-2 * F.col("flat") * F.log(probability))


def _symptom_scores() -> dict[str, Column]:
    relative_features = ("excess", "imbalance")
    return {
        "implausible": CERTAIN * F.sqrt("unfit"),
        "frozen": _frozen_sensor_score(),
        "spike": _robust_z_score("peak", _PEAK_NOISE),
        "shifted": F.least(
            *(
                F.abs(_robust_z_score(feature, _LEVEL_NOISE))
                for feature in relative_features
            )
        ),
        "drift": F.least(*map(_drift, relative_features)),
        "dropout": CERTAIN * (2 * (_sensor_median("sent") - F.col("sent")) - 1),
    }


def compute_fault_scores(
    readings: DataFrame, radius_km: float = NEIGHBOUR_RADIUS_KM
) -> DataFrame:
    """Return an overall ``score`` from 0 to 1, the symptom scores and the most likely fault per station-day.

    ``pollutant`` and ``symptom`` identify the highest symptom score. They are null if it is below ``SUSPICIOUS``.
    """
    # Repartition by station so that all the windows and the final aggregation share one shuffle.
    daily_df = _centre_features(
        _with_spatial_excess(readings, radius_km).repartition("id_estacion")
    )
    first_day = F.min(F.when(F.col("level").isNotNull(), F.col("fecha"))).over(
        Window.partitionBy(*_SENSOR_KEY)
    )
    scores = {
        name: F.greatest(score, F.lit(0.0)) for name, score in _symptom_scores().items()
    }
    candidates = (
        F.expr(f"struct({name} AS evidence, pollutant, '{name}' AS symptom)")
        for name in scores
    )
    worst = F.col("worst")
    return (
        daily_df.withColumn("age", F.datediff("fecha", first_day))
        .withColumns(scores)
        .groupBy("id_estacion", "fecha")
        .agg(
            F.max(F.greatest(*candidates)).alias("worst"),
            *(F.max(name).alias(name) for name in scores),
        )
        .select(
            "id_estacion",
            "fecha",
            (1 - 1 / (1 + (worst.evidence / SUSPICIOUS) ** 2)).alias("score"),
            *(
                F.when(worst.evidence >= SUSPICIOUS, worst[name]).alias(name)
                for name in ("pollutant", "symptom")
            ),
            *scores,
        )
    )


def fault_scores_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``compute_fault_scores`` on the export in ``data_dir``."""
    return compute_fault_scores(exports.read_readings(spark, data_dir))
