"""Station reports: completeness, outages, stuck sensors, latest status, attribute history and identity resolution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationlake.functions.bands import measurement_bands
from stationlake.functions.measures import finite
from stationlake.functions.periods import (
    count_slots,
    hour_number,
    hours,
    whole_seconds_between,
)
from stationlake.operators.components import with_component
from stationlake.operators.merge import max_row_per_key
from stationlake.operators.sequences import (
    find_equal_value_runs,
    with_preceding_aggregate,
    with_time_slice,
)
from stationlake.plans import silver
from stationlake.plans.series import filter_dated, group_by_station_day
from stationlake.session import tune_partitions
from stationlake.sources import exports
from stationlake.sources.lake import sandbox
from stationlake.sources.scratch import materialize
from stationlake.sources.tables import save

ATTRIBUTE_COLUMNS = ("nombre", "direccion", "tipozona", "tipoemisio")

# Maximum number of stations whose latest timestamps are broadcast (16 bytes per station).
BROADCAST_STATIONS = 1_000_000

_STATION_TIME_KEY = ("id_estacion", "slice", "fecha_carg")


def _latest_load_time(readings: DataFrame) -> Column:
    return readings.agg(F.max("loaded_at")).scalar()


def _slice_readings(readings: DataFrame) -> DataFrame:
    return with_time_slice(
        tune_partitions(filter_dated(readings)), ["id_estacion"], "fecha_carg"
    )


def completeness(readings: DataFrame, hours_needed: int = 18) -> DataFrame:
    """Count the hours with data per station and day of the load period, including days with no readings."""
    hour = F.col("hour")
    hour_exprs = {"hours_reported": hour}
    hour_exprs |= {
        f"hours_{name}": F.when(finite(name).isNotNull(), hour)
        for name in ("no2", "pm10", "pm25")
    }
    daily_coverage = materialize(
        group_by_station_day(
            readings.selectExpr(
                "*", "objectid AS id_estacion", "hour(fecha_carg) AS hour"
            )
        ).agg(
            *(
                count_slots(hour_expr).alias(name)
                for name, hour_expr in hour_exprs.items()
            ),
            F.to_date(F.min("loaded_at")).alias("first_load"),
            F.to_date(F.max("loaded_at")).alias("last_load"),
        ),
        "days",
    )
    date_range = daily_coverage.agg(
        F.sequence(F.min("first_load"), F.max("last_load"))
    ).scalar()
    stations = (
        daily_coverage.select("id_estacion").distinct().withColumn("period", date_range)
    )
    return (
        stations.select("id_estacion", F.explode("period").alias("fecha"))
        .join(daily_coverage, ["id_estacion", "fecha"], "left")
        .select(
            "id_estacion",
            "fecha",
            *(F.zeroifnull(name).alias(name) for name in hour_exprs),
        )
        .withColumn("complete", F.col("hours_reported") >= hours_needed)
    )


def outages(readings: DataFrame, longer_than_hours: int = 3) -> DataFrame:
    """Find long reporting gaps per station, including gaps still ongoing at the latest load.

    An outage cannot fit inside a time bucket of ``longer_than_hours``, so only the first and last
    timestamps of each bucket are sorted, regardless of the sampling frequency.
    """
    buckets = (
        filter_dated(readings)
        .groupBy(
            "id_estacion", hour_number("fecha_carg", longer_than_hours).alias("stretch")
        )
        .agg(F.min("fecha_carg").alias("first"), F.max("fecha_carg").alias("gap_start"))
    )
    return (
        buckets.withColumn(
            "gap_end",
            F.lead("first").over(Window.partitionBy("id_estacion").orderBy("stretch")),
        )
        .withColumn("until", F.coalesce("gap_end", _latest_load_time(readings)))
        .filter(F.col("until") > F.col("gap_start") + hours(longer_than_hours))
        .select(
            "id_estacion",
            "gap_start",
            "gap_end",
            whole_seconds_between("gap_start", "until").alias("gap_seconds"),
            F.col("gap_end").isNull().alias("ongoing"),
        )
    )


def stuck_sensors(
    readings: DataFrame, least_hours: int = 6, least_instants: int = 6
) -> DataFrame:
    """Find long runs in which a sensor reported the same value at successive timestamps."""
    pollutants = ["no2", "pm10", "pm25", "o3"]
    deduplicated = (
        _slice_readings(readings)
        .groupBy(*_STATION_TIME_KEY)
        .agg(*(F.max(finite(name)).alias(name) for name in pollutants))
    )
    is_long_run = (F.col("instants") >= least_instants) & (
        F.col("run_end") >= F.col("run_start") + hours(least_hours)
    )
    return find_equal_value_runs(
        deduplicated, ["id_estacion"], "fecha_carg", pollutants, keep=is_long_run
    ).selectExpr(
        "id_estacion",
        "name AS pollutant",
        "run_start",
        "run_end",
        "instants",
        "value AS stuck_value",
    )


def _find_latest_candidates(measurements: DataFrame) -> DataFrame:
    """Pre-filter to the rows at each station's latest timestamp, using a per-station max to avoid a sort.

    Keep all rows if there are too many stations to broadcast, since a shuffle join would skew on a hot station.
    """
    latest_times = materialize(
        measurements.groupBy("id_estacion").agg(
            F.max(silver.TIME_COLUMN).alias(silver.TIME_COLUMN)
        ),
        "newest",
    )
    if latest_times.count() > BROADCAST_STATIONS:
        return tune_partitions(measurements)
    return measurements.join(
        F.broadcast(latest_times), latest_times.columns, "left_semi"
    )


def latest_status(readings: DataFrame, stale_after_hours: int = 3) -> DataFrame:
    """Return each station's latest measurement and its bands, ignoring rows timestamped after their load time."""
    order_by = [silver.TIME_COLUMN, "loaded_at", "pm25", "no2", "nombre_estacion"]
    valid_df = silver.measurements(readings).filter(
        F.col(silver.TIME_COLUMN) <= F.col("loaded_at")
    )
    is_stale = F.col(silver.TIME_COLUMN) + hours(stale_after_hours) < _latest_load_time(
        readings
    )
    return max_row_per_key(
        _find_latest_candidates(valid_df).select("id_estacion", *order_by),
        ["id_estacion"],
        order_by,
    ).select(
        "id_estacion",
        silver.TIME_COLUMN,
        "nombre_estacion",
        "pm25",
        "no2",
        *measurement_bands(),
        is_stale.alias("stale"),
    )


def history(readings: DataFrame) -> DataFrame:
    """Build the SCD Type 2 station dimension, with one numbered version per period of unchanged attributes."""
    attributes = _slice_readings(readings).select(
        *_STATION_TIME_KEY, "loaded_at", F.struct(*ATTRIBUTE_COLUMNS).alias("site")
    )
    deduplicated = max_row_per_key(attributes, _STATION_TIME_KEY, ["loaded_at", "site"])
    versions = materialize(
        find_equal_value_runs(deduplicated, ["id_estacion"], "fecha_carg", ["site"]),
        "versions",
    )
    numbered_versions = with_preceding_aggregate(
        versions,
        "earlier",
        F.sum,
        F.lit(1),
        series=["id_estacion"],
        order=["run_start"],
        slices=F.col("slice"),
    )
    return numbered_versions.select(
        "id_estacion",
        (F.zeroifnull("earlier") + 1).cast("int").alias("version"),
        "value.*",
        F.col("run_start").alias("valid_from"),
        F.col("next_time").alias("valid_to"),
        "instants",
    )


def identity_groups(readings: DataFrame) -> DataFrame:
    """Group station IDs into physical stations using connected components over shared devices.

    Each ID is linked to its device's minimum station ID, avoiding a pairwise explosion for widely shared devices.
    """
    device = F.nullif(F.trim("fiwareid"), F.lit("")).alias("device")
    station_devices = materialize(
        readings.groupBy(F.col("objectid").alias("id_estacion"), device).count(), "uses"
    )
    device_owners = (
        station_devices.filter("device IS NOT NULL")
        .groupBy("device")
        .agg(F.min("id_estacion").alias("owner"))
    )
    with_owners = station_devices.join(device_owners, "device", "left")
    stations = with_owners.groupBy("id_estacion").agg(
        F.sum("count").alias("rows"), F.expr("count_if(owner = id_estacion) AS devices")
    )
    edges = with_owners.filter("owner <> id_estacion").select("id_estacion", "owner")
    members = with_component(stations, "id_estacion", edges, "group_id")
    group_stats = members.groupBy("group_id").agg(
        F.count("*").alias("group_size"),
        F.sum("devices").alias("group_devices"),
        F.sum("rows").alias("group_rows"),
    )
    return members.join(group_stats, "group_id").select(
        "id_estacion", *group_stats.columns
    )


def completeness_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``completeness`` on an export."""
    return completeness(exports.read_readings(spark, data_dir))


def outages_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``outages`` on an export."""
    return outages(exports.read_readings(spark, data_dir))


def stuck_sensors_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``stuck_sensors`` on an export."""
    return stuck_sensors(exports.read_readings(spark, data_dir))


def latest_status_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``latest_status`` on an export."""
    return latest_status(exports.read_readings(spark, data_dir))


def history_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``history`` on an export and save the result as a dimension table in a sandbox."""
    return save(
        history(exports.read_readings(spark, data_dir)),
        sandbox(spark).path("gold", "stations"),
    )


def identity_groups_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``identity_groups`` on an export."""
    return identity_groups(exports.read_readings(spark, data_dir))
