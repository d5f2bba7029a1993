"""Air quality scales that map a concentration to a band name."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_DATA = "Sin Datos"


@dataclass(frozen=True)
class Scale:
    """Bands with inclusive upper bounds in ascending order, plus a ``worst`` band for higher values."""

    upper_bounds: dict[str, float]
    worst: str

    def classify(self, value: Column) -> Column:
        """Return the band for ``value``. The first band has no lower bound, and null maps to ``NO_DATA``."""
        band = F.when(value.isNull(), NO_DATA)
        for name, bound in self.upper_bounds.items():
            band = band.when(value <= bound, name)
        return band.otherwise(self.worst)


# Band names and their upper bounds in micrograms per cubic metre.
PM25_SCALE = Scale(
    {"Excelente": 5, "Buena": 10, "Moderada": 15, "Pobre": 25, "Muy Pobre": 35},
    "Peligrosa",
)
NO2_SCALE = Scale(
    {"Excelente": 10, "Buena": 25, "Moderada": 40, "Pobre": 50}, "Peligrosa"
)
WEEK_SCALE = Scale(
    {"Semana Buena": 10, "Semana Moderada": 15, "Semana Pobre": 25},
    "Semana Muy Contaminada",
)

# Exclusive PM2.5 lower bounds for the two worst bands and the worst band, respectively.
POLLUTED_PM25 = PM25_SCALE.upper_bounds["Pobre"]
DANGEROUS_PM25 = PM25_SCALE.upper_bounds["Muy Pobre"]


def measurement_bands() -> list[Column]:
    """Return the band classification columns for ``pm25`` and ``no2``."""
    return [
        PM25_SCALE.classify(F.col("pm25")).alias("clasificacion_pm25"),
        NO2_SCALE.classify(F.col("no2")).alias("clasificacion_no2"),
    ]
