"""Definitions of the four gold marts.

The hourly, daily and weekly marts are built in two steps. First, a *summary* per station and period holds
partial aggregates (sums, minima, maxima and counts) that can be merged with later summaries. The output
columns are then derived from it. Catalyst prunes the aggregates that a mart does not use.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.functions import exact
from stationlake.functions.bands import WEEK_SCALE, measurement_bands
from stationlake.functions.periods import hour_start, slot_mask, week_number, week_start
from stationlake.plans import deltas
from stationlake.plans.silver import TIME_COLUMN

STATION_COLUMNS = ("ciudad", "id_estacion", "nombre_estacion")
WEEKLY_LOOKBACK_DAYS = 7

# Column name of each measure in the detail mart.
DETAIL_NAMES = {
    "no2": "dioxido_nitrogeno",
    "pm10": "particulas_gruesas",
    "pm25": "particulas_finas",
    "so2": "dioxido_azufre",
    "o3": "ozono",
    "co": "monoxido_carbono",
}
_MEASURES = tuple(DETAIL_NAMES)
_MIN_MAX_MEASURES = ("pm25", "pm10", "no2")
_MIN_MAX_AGGREGATES = [
    (agg, measure) for agg in ("max", "min") for measure in _MIN_MAX_MEASURES
]


def summary() -> list[Column]:
    """Return the aggregate expressions that summarize a group of measurements."""
    return [
        *exact.totals(*_MEASURES),
        *(
            F.expr(f"{agg}({measure}) AS {agg}_{measure}")
            for agg, measure in _MIN_MAX_AGGREGATES
        ),
        F.count("*").alias("measurements"),
        slot_mask(F.dayofweek(TIME_COLUMN)).alias("weekdays"),
    ]


def merge_summaries() -> list[Column]:
    """Return the aggregate expressions that merge a group of summaries into one."""
    return [
        *exact.merged_totals(*_MEASURES),
        *(
            F.expr(f"{agg}({agg}_{measure}) AS {agg}_{measure}")
            for agg, measure in _MIN_MAX_AGGREGATES
        ),
        F.sum("measurements").alias("measurements"),
        F.bit_or("weekdays").alias("weekdays"),
    ]


@dataclass(frozen=True, eq=False)
class Mart:
    """Specification of how a mart is computed, stored and incrementally refreshed.

    ``period`` is the time column. It forms the merge key with the station ID, and its date is the partition.
    ``grain`` defines the time columns to group by; the detail mart has none. ``figures`` returns the
    output columns. ``count`` and ``pm25`` name the measurement count and PM2.5 columns.
    """

    name: str
    period: str
    grain: Mapping[str, Callable[[str], Column]]
    figures: Callable[[], list[Column | str]]
    policy: deltas.IncrementalPolicy
    count: str | None
    pm25: str
    days_per_partition: int = 1

    @property
    def key(self) -> tuple[str, str]:
        return self.period, "id_estacion"

    def with_periods(self, measurements: DataFrame) -> DataFrame:
        """Add the grain's time columns to the measurements."""
        return measurements.withColumns(
            {name: period_func(TIME_COLUMN) for name, period_func in self.grain.items()}
        )

    def summarize(self, measurements: DataFrame, *extra_aggs: Column) -> DataFrame:
        """Compute one summary, plus ``extra_aggs``, per period, station and exact station name."""
        return (
            self.with_periods(measurements)
            .groupBy(*self.grain, *STATION_COLUMNS)
            .agg(*summary(), *extra_aggs)
        )

    def build(self, measurements: DataFrame) -> DataFrame:
        """Build the mart's rows from the given silver rows."""
        return (self.summarize(measurements) if self.grain else measurements).select(
            *self.figures()
        )

    def measurements(self) -> Column:
        """Return the number of measurements that each mart row represents."""
        return F.col(self.count) if self.count else F.lit(1).cast("long")


def _mean_columns(prefix: str, measures: tuple[str, ...]) -> list[Column]:
    return [
        exact.rounded_mean(name).alias(f"{prefix}_{'ozono' if name == 'o3' else name}")
        for name in measures
    ]


def _detail_columns() -> list[Column | str]:
    return [
        TIME_COLUMN,
        hour_start(TIME_COLUMN).alias("hora_agrupada"),
        F.to_date(TIME_COLUMN).alias("fecha"),
        F.hour(TIME_COLUMN).alias("hora_del_dia"),
        F.dayofweek(TIME_COLUMN).alias("dia_semana"),
        *("id_estacion", "nombre_estacion", "ciudad"),
        *(F.col(measure).alias(name) for measure, name in DETAIL_NAMES.items()),
        "estado_calidad_aire",
        *measurement_bands(),
    ]


def _hourly_columns() -> list[Column | str]:
    return [
        "fecha_hora",
        *STATION_COLUMNS,
        *_mean_columns("promedio", _MEASURES),
        F.expr("measurements AS total_mediciones_hora"),
    ]


def _daily_columns() -> list[Column | str]:
    return [
        "fecha_medicion",
        *STATION_COLUMNS,
        *_mean_columns("promedio_diario", ("no2", "pm10", "pm25")),
        *(
            F.expr(f"round(max_{measure}, 2) AS pico_{measure}")
            for measure in ("no2", "pm10")
        ),
        F.expr("measurements AS total_mediciones_dia"),
    ]


def _weekly_columns() -> list[Column | str]:
    first_day_in_year = F.expr("greatest(inicio_semana, make_date(anio, 1, 1))")
    return [
        "inicio_semana",
        F.date_add("inicio_semana", 6).alias("fin_semana"),
        week_number(first_day_in_year).alias("numero_semana"),
        *("anio", "id_estacion", "nombre_estacion", "ciudad"),
        *_mean_columns("promedio_semanal", _MEASURES),
        *(
            F.expr(f"round(max_{measure}, 2) AS maximo_{measure}_semana")
            for measure in _MIN_MAX_MEASURES
        ),
        *(
            F.expr(f"round(min_{measure}, 2) AS minimo_{measure}_semana")
            for measure in _MIN_MAX_MEASURES
        ),
        F.expr("measurements AS total_mediciones_semana"),
        F.expr("bigint(bit_count(weekdays)) AS dias_con_datos"),
        WEEK_SCALE.classify(exact.banding_mean("pm25")).alias("clasificacion_semana"),
    ]


DETAIL = Mart(
    name="detail",
    period=TIME_COLUMN,
    grain={},
    figures=_detail_columns,
    policy=deltas.after_watermark(timedelta(microseconds=1)),
    count=None,
    pm25="particulas_finas",
)
HOURLY = Mart(
    name="hourly",
    period="fecha_hora",
    grain={"fecha_hora": hour_start},
    figures=_hourly_columns,
    policy=deltas.after_watermark(timedelta(hours=1)),
    count="total_mediciones_hora",
    pm25="promedio_pm25",
)
DAILY = Mart(
    name="daily",
    period="fecha_medicion",
    grain={"fecha_medicion": F.to_date},
    figures=_daily_columns,
    policy=deltas.watermark_lookback(timedelta(days=1)),
    count="total_mediciones_dia",
    pm25="promedio_diario_pm25",
)
# The year is part of the grain, so a week that spans New Year has two rows with the same merge key.
WEEKLY = Mart(
    name="weekly",
    period="inicio_semana",
    grain={"inicio_semana": week_start, "anio": F.year},
    figures=_weekly_columns,
    policy=deltas.last_days(WEEKLY_LOOKBACK_DAYS),
    count="total_mediciones_semana",
    pm25="promedio_semanal_pm25",
    days_per_partition=7,
)
WEEKLY_ALIGNED = replace(WEEKLY, policy=deltas.whole_weeks(WEEKLY_LOOKBACK_DAYS))

MARTS = (DETAIL, HOURLY, DAILY, WEEKLY)


def hourly_with_lookback(hours: int) -> Mart:
    """Return an hourly mart that also recomputes its last stored hour and the preceding ``hours`` hours."""
    return replace(HOURLY, policy=deltas.watermark_lookback(timedelta(hours=hours)))
