"""Data quality tests for the marts and bronze: test reports, failing rows and gated publishing."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructType

from stationlake.functions.measures import PLAUSIBLE_MAXIMUM
from stationlake.operators import checks
from stationlake.operators.checks import ERROR, WARN, Check
from stationlake.plans import silver
from stationlake.plans.marts import DAILY, HOURLY, STATION_COLUMNS, Mart
from stationlake.session import run_concurrently
from stationlake.sources import exports
from stationlake.sources.lake import Lake, sandbox
from stationlake.sources.scratch import materialize
from stationlake.sources.tables import save

TESTED_MARTS = (HOURLY, DAILY)

_DAILY_RANGES = [
    checks.accepted_range(
        f"promedio_diario_{pollutant}", 0, PLAUSIBLE_MAXIMUM[pollutant], WARN
    )
    for pollutant in ("no2", "pm10", "pm25")
]


def mart_checks(mart: Mart, city: str = silver.CITY) -> list[Check]:
    """Return the checks for the hourly or daily mart."""
    return [
        *map(checks.not_null, (mart.period, *STATION_COLUMNS, mart.count)),
        checks.accepted_values("ciudad", [city]),
        checks.unique_combination([*mart.key, "ciudad"]),
        *(_DAILY_RANGES if mart is DAILY else ()),
    ]


def report(lake: Lake, marts: Mapping[Mart, DataFrame]) -> DataFrame:
    """Run all tests on the given marts, then save and return a report with one row per test."""
    city = lake.settings().city
    results = (
        checks.run_checks(df, mart_checks(mart, city))
        .select(F.lit(mart.name).alias("mart"), "*")
        .drop("number")
        for mart, df in marts.items()
    )
    return save(
        reduce(DataFrame.unionByName, results), lake.path("audit", "test_report")
    )


def has_errors(test_report: DataFrame) -> bool:
    """Return whether the report has errors that should fail the run. Warnings are ignored."""
    return not test_report.filter(F.col("status") == ERROR).isEmpty()


def store_failures(lake: Lake, marts: Mapping[Mart, DataFrame]) -> DataFrame:
    """Save and return one record per mart row and failed test."""

    def get_failures(mart: Mart) -> DataFrame:
        checked_df = checks.with_failed_checks(
            marts[mart], mart_checks(mart, lake.settings().city)
        )
        return checked_df.select("*", F.inline("broken")).select(
            F.lit(mart.name).alias("mart"),
            *("test", "column_name"),
            F.col(mart.period).cast("timestamp").alias("period_start"),
            *("id_estacion", "nombre_estacion", "observed", "severity"),
        )

    return save(
        reduce(DataFrame.unionByName, map(get_failures, marts)),
        lake.path("audit", "test_failures"),
    )


def publish_gated(lake: Lake, mart: Mart, rows: DataFrame) -> DataFrame:
    """Publish and return the rows that pass all error-level tests, with a ``warnings`` count.

    The other rows are quarantined in the audit layer, with their failed error-level tests in ``reason``.
    """
    errors_sql = f"filter(broken, finding -> finding.severity = '{ERROR}')"
    tests = mart_checks(mart, lake.settings().city)
    checked_df = checks.with_failed_checks(
        materialize(rows, "candidates"), tests
    ).withColumns(
        {
            "warnings": F.expr(f"size(broken) - size({errors_sql})"),
            "reason": F.expr(
                f"concat_ws(', ', transform({errors_sql}, error -> error.test || ':' || error.column_name))"
            ),
        }
    )
    valid_df = checked_df.filter("reason = ''").drop("broken", "reason")
    quarantined_df = checked_df.filter("reason <> ''").drop("broken")
    published_table = lake.dated_table(
        "gold", f"{mart.name}_published", valid_df.schema, mart.period
    )
    run_concurrently(
        lake.spark,
        lambda: save(quarantined_df, lake.path("audit", f"{mart.name}_quarantine")),
        lambda: published_table.overwrite(valid_df),
    )
    return published_table.read()


def _parse_declared_check(test: Row, table_schema: StructType) -> Check | None:
    """Build a check from a user-declared test, or return ``None`` if it is invalid for the table schema."""
    names = test.column_names
    severity = WARN if test.severity == WARN else ERROR
    if not names or not set(names) <= set(table_schema.names):
        return None
    if test.kind == checks.UNIQUE_COMBINATION:
        return checks.unique_combination(names, severity)
    match test.kind, names, table_schema[names[0]].dataType:
        case checks.NOT_NULL, [name], _:
            return checks.not_null(name, severity)
        case checks.ACCEPTED_VALUES, [name], StringType():
            return checks.accepted_values(
                name,
                (value for value in test.accepted or () if value is not None),
                severity,
            )
        case checks.ACCEPTED_RANGE, [name], NumericType():
            return checks.accepted_range(name, test.min_value, test.max_value, severity)
    return None


def run_declared_tests(declared: DataFrame, rows: DataFrame) -> DataFrame:
    """Return ``failures`` and ``status`` for each declared test. Tests that do not match the schema are ``invalid``.

    The declarations are configuration used to build the query plan, so they are collected to the driver first.
    """
    parsed_checks = {
        test.test_id: _parse_declared_check(test, rows.schema)
        for test in declared.collect()
    }
    valid_checks = {test_id: check for test_id, check in parsed_checks.items() if check}
    if not valid_checks:
        return declared.selectExpr(
            "test_id", "bigint(NULL) AS failures", "'invalid' AS status"
        )
    test_id = F.get(F.lit(list(valid_checks)), "number").cast("long").alias("test_id")
    results_df = checks.run_checks(rows, list(valid_checks.values())).select(
        test_id, "failures", "status"
    )
    return (
        declared.select("test_id")
        .join(results_df, "test_id", "left")
        .fillna({"status": "invalid"})
    )


def _build_tested_marts(spark: SparkSession, data_dir: str) -> dict[Mart, DataFrame]:
    """Materialize each tested mart once from an export, keeping only the columns its tests use."""
    measurements = silver.measurements(exports.read_readings(spark, data_dir))

    def materialize_mart(mart: Mart) -> DataFrame:
        tested_columns = dict.fromkeys(
            name for check in mart_checks(mart) for name in check.columns
        )
        return materialize(mart.build(measurements).select(*tested_columns), mart.name)

    return dict(
        zip(
            TESTED_MARTS,
            run_concurrently(
                spark, *(partial(materialize_mart, mart) for mart in TESTED_MARTS)
            ),
        )
    )


def report_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test report for an export's hourly and daily marts."""
    return report(sandbox(spark), _build_tested_marts(spark, data_dir))


def failures_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that fail tests in an export's hourly and daily marts."""
    return store_failures(sandbox(spark), _build_tested_marts(spark, data_dir))


def publish_daily_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of an export's daily mart that pass the quality gate."""
    return publish_gated(
        sandbox(spark),
        DAILY,
        DAILY.build(silver.measurements(exports.read_readings(spark, data_dir))),
    )


def declared_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an export's declared tests on its bronze rows and return the results."""
    return run_declared_tests(
        exports.declared_tests(spark, data_dir), exports.read_readings(spark, data_dir)
    )
