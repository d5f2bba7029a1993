"""Set up an environment and register its tables so later processes can query them by name.

Spark's default catalog does not persist across processes. All table and view definitions are therefore stored
in the lake, and ``attach`` registers them in the current catalog. With a metastore, this changes nothing.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.jobs import gold, silver_view
from stationlake.plans import records, silver
from stationlake.plans.marts import MARTS
from stationlake.session import run_concurrently
from stationlake.sources import exports
from stationlake.sources.lake import Lake, sandbox

# The city for each environment when replaying an export.
REPLAYED_CITIES = {"prod": "Valencia", "dev": "Ensayo"}


def set_up(
    lake: Lake, city: str | None = None, strict_coordinates: bool | None = None
) -> None:
    """Create any missing parts of the environment and save the given settings. Safe to rerun."""
    lake.create().change_settings(city=city, strict_coordinates=strict_coordinates)
    attach(lake)


def attach(lake: Lake) -> dict[str, str]:
    """Register an environment in the catalog and return the qualified names of bronze, silver and the built marts.

    Fails if the environment was never set up.
    """
    silver_view.publish(lake)
    qualified_names = {"bronze": lake.bronze.sql_name, "silver": silver_view.name(lake)}
    namespace = lake.create_namespace("gold")
    for mart in MARTS:
        if (mart_table := gold.table(lake, mart)).folder.exists():
            qualified_names[mart.name] = f"{namespace}.{mart.name}"
            mart_table.register(qualified_names[mart.name])
    lake.register_derived()
    return qualified_names


def overview(lake: Lake) -> DataFrame:
    """Return the city, row count, station count and date range of each relation, read through the catalog."""
    time_columns = {"bronze": "fecha_carg", "silver": silver.TIME_COLUMN} | {
        mart.name: mart.period for mart in MARTS
    }

    def summarize_relation(relation: str, qualified_name: str) -> DataFrame:
        station_col, city_col = (
            ("objectid", F.lit(None).cast("string"))
            if relation == "bronze"
            else ("id_estacion", "ciudad")
        )
        return lake.spark.table(qualified_name).agg(
            F.lit(lake.environment).alias("environment"),
            F.lit(relation).alias("relation"),
            F.lit(qualified_name).alias("qualified_name"),
            F.max(city_col).alias("ciudad"),
            F.count("*").alias("row_count"),
            F.count_distinct(station_col).alias("stations"),
            F.to_date(F.min(time_columns[relation])).alias("first_date"),
            F.to_date(F.max(time_columns[relation])).alias("last_date"),
        )

    return reduce(
        DataFrame.unionByName,
        (summarize_relation(*entry) for entry in attach(lake).items()),
    )


def two_environments_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set up, load, build and summarize ``prod`` from an export's bronze rows and ``dev`` from its raw records.

    Each of the four jobs uses its own namespaces to simulate a new process that sees only the stored files.
    """
    base_lake = sandbox(spark)
    inputs_by_env = {
        "prod": exports.read_readings(spark, data_dir),
        "dev": records.accepted(exports.raw_lines(spark, data_dir)).withColumn(
            "loaded_at", F.current_timestamp()
        ),
    }

    def run_jobs(environment: str) -> DataFrame:
        lake = replace(base_lake, environment=environment)
        setup_lake, load_lake, refresh_lake, overview_lake = (
            replace(lake, name=f"{lake.name}_{job}") for job in range(4)
        )
        set_up(setup_lake, REPLAYED_CITIES[environment])
        load_lake.bronze.append(inputs_by_env[environment])
        gold.refresh_all(refresh_lake)
        return overview(overview_lake)

    overviews = run_concurrently(
        spark, *(partial(run_jobs, environment) for environment in inputs_by_env)
    )
    return reduce(DataFrame.unionByName, overviews)
