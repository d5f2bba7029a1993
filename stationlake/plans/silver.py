"""The silver layer: timestamped bronze rows with analyst-facing column names and numeric coordinates."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stationlake.functions.geo import coordinate_sql
from stationlake.functions.measures import finite_sql
from stationlake.schema import DAY_COLUMN
from stationlake.sources.tables import sql_string_literal

CITY = "Valencia"
TIME_COLUMN = "fecha_hora_medicion"

# Passed through when present in bronze, so that incremental runs can detect new rows and prune old partitions.
METADATA_COLUMNS = ("loaded_at", DAY_COLUMN)

_IS_DATED = "fecha_carg IS NOT NULL"


def _build_select_list(city: str, strict_coordinates: bool = False) -> list[str]:
    column_exprs = {
        "id_estacion": "objectid",
        "fiware_id": "fiwareid",
        "nombre_estacion": "nombre",
        "ciudad": sql_string_literal(city),
        **{
            measure: finite_sql(measure)
            for measure in ("no2", "pm10", "pm25", "so2", "o3", "co")
        },
        "estado_calidad_aire": "calidad_am",
        "direccion": "direccion",
        "tipo_zona": "tipozona",
        "tipo_emision": "tipoemisio",
        "parametros_medidos": "parametros",
        "mediciones_texto": "mediciones",
        "latitud": coordinate_sql("geo_point_2d", "lat", strict_coordinates),
        "longitud": coordinate_sql("geo_point_2d", "lon", strict_coordinates),
        TIME_COLUMN: "fecha_carg",
    }
    return [f"{expr} AS {name}" for name, expr in column_exprs.items()]


def measurements(
    readings: DataFrame, city: str = CITY, strict_coordinates: bool = False
) -> DataFrame:
    """Transform a batch or stream of bronze rows into silver rows. NaN and infinite values become null.

    Non-numeric coordinates also become null, or fail the query if ``strict_coordinates`` is set.
    """
    metadata_cols = [name for name in METADATA_COLUMNS if name in readings.columns]
    return readings.filter(_IS_DATED).selectExpr(
        *_build_select_list(city, strict_coordinates), *metadata_cols
    )


def build_view_sql(
    bronze_table: str, city: str = CITY, strict_coordinates: bool = False
) -> str:
    """Build the SQL equivalent of ``measurements`` over a catalog table, for use as a view definition."""
    columns = ", ".join(
        [*_build_select_list(city, strict_coordinates), *METADATA_COLUMNS]
    )
    return f"SELECT {columns} FROM {bronze_table} WHERE {_IS_DATED}"
