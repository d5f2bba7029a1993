"""Command-line interface with one subcommand per schedulable job."""

from __future__ import annotations

import argparse
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from stationlake import schema, session
from stationlake.catalog import (
    BRONZE_STREAMS,
    RAW_STREAMS,
    REPORTS,
    UNORDERED_STREAMS,
    get_doc_summary,
)
from stationlake.jobs import (
    bronze,
    data_tests,
    end_to_end,
    environments,
    gold,
    landing,
    reporting,
    silver_view,
    withdrawals,
)
from stationlake.jobs.archive import Archive
from stationlake.operators.merge import upsert, upsert_strict
from stationlake.plans import deltas
from stationlake.plans.marts import (
    DAILY,
    HOURLY,
    MARTS,
    WEEKLY,
    WEEKLY_ALIGNED,
    hourly_with_lookback,
)
from stationlake.sources import raw_files
from stationlake.sources.lake import DEFAULT_ENVIRONMENT, Lake, bronze_table
from stationlake.sources.tables import get_table_location

Options = argparse.Namespace
AddCommand = Callable[..., argparse.ArgumentParser]


def _get_lake(spark: SparkSession, options: Options) -> Lake:
    return Lake(spark, options.root, options.environment)


def _read_responses(spark: SparkSession, options: Options) -> DataFrame:
    return spark.read.schema(schema.RESPONSES).parquet(options.responses)


def _init(spark: SparkSession, options: Options) -> None:
    """Set up an environment: its raw zone, its empty bronze layer, the silver view and its settings."""
    environments.set_up(
        _get_lake(spark, options), options.city, options.strict_coordinates
    )


def _sql(spark: SparkSession, options: Options) -> None:
    """Run a SQL statement against the environment's tables, or list the tables if no statement is given."""
    lake = _get_lake(spark, options)
    if options.statement:
        environments.attach(lake)
        spark.sql(options.statement).show(truncate=False)
    else:
        environments.overview(lake).show(truncate=False)


def _land(spark: SparkSession, options: Options) -> None:
    """Write each successful, non-empty response as a raw file."""
    landing.land(_read_responses(spark, options), options.raw_zone).groupBy(
        "outcome"
    ).count().show()


def _load_hour(spark: SparkSession, options: Options) -> None:
    """Append the raw files for the run's hour to an existing bronze table."""
    declared_schema = (
        schema.parse_declaration(options.schema.read_text())
        if options.schema
        else schema.DECLARED
    )
    if options.root:
        lake = _get_lake(spark, options)
        source = options.input or lake.raw_zone
        target = lake.bronze.folder.path
    else:
        source = options.input
        target = options.output or get_table_location(spark, options.table)
    bronze.load_hour(
        source,
        bronze_table(spark, target, declared_schema, options.table),
        options.run_time,
    )


def _backfill(spark: SparkSession, options: Options) -> None:
    """Load all raw records missing from bronze, and quarantine rejected records."""
    bronze.backfill(_get_lake(spark, options), options.days)


def _load_new(spark: SparkSession, options: Options) -> None:
    """Load only the raw measurements whose (station, timestamp) key is not yet in bronze."""
    lake = _get_lake(spark, options)
    raw_zone, days = lake.raw_zone, options.days
    with (
        raw_files.read_days(spark, raw_zone, days)
        if days
        else raw_files.read_all(spark, raw_zone)
    ) as lines:
        bronze.load_new_only(lines, lake)


def _archive(spark: SparkSession, options: Options) -> None:
    """Compact small raw files into a verified archive by landing date. The source files are not deleted."""
    archive = Archive(spark, options.archive)
    for batch in raw_files.read_in_steps(spark, _get_lake(spark, options).raw_zone):
        with batch as lines:
            archive.add(lines)


def _restore(spark: SparkSession, options: Options) -> None:
    """Restore archived files to the raw zone."""
    Archive(spark, options.archive).restore(
        _get_lake(spark, options).raw_zone, options.days
    )


def _withdraw(spark: SparkSession, options: Options) -> None:
    """Remove readings with error codes or invalid timestamps from bronze, and correct the marts."""
    withdrawals.withdraw(_get_lake(spark, options)).groupBy(
        "mart", "action"
    ).count().show()


def _compact(spark: SparkSession, options: Options) -> None:
    """Write a deduplicated copy of bronze, partitioned by date."""
    lake = _get_lake(spark, options)
    bronze.compact(lake.bronze.require().read(), lake)


def _refresh(spark: SparkSession, options: Options) -> None:
    """Publish the silver view and refresh the marts."""
    overrides = {WEEKLY: WEEKLY_ALIGNED} if options.whole_weeks else {}
    if options.lookback_hours is not None:
        overrides[HOURLY] = hourly_with_lookback(options.lookback_hours)
    selected_marts = [
        overrides.get(mart, mart) for mart in MARTS if mart.name in options.marts
    ]
    merge_fn = upsert_strict if options.strict_merge else upsert
    lake = _get_lake(spark, options)
    lake.change_settings(
        city=options.city, strict_coordinates=options.strict_coordinates
    )
    gold.refresh_all(
        lake,
        options.run_date,
        options.full_refresh,
        selected_marts,
        merge_fn,
        options.loaded_since,
    )


def _upsert_latest(spark: SparkSession, options: Options) -> None:
    """Upsert the most recently loaded version of each measurement into a deduplicated copy of the detail mart."""
    lake = _get_lake(spark, options)
    measurements = silver_view.publish(lake)
    if options.loaded_since:
        measurements = deltas.loaded_since(measurements, options.loaded_since)
    gold.upsert_latest(lake, measurements)


def _test(spark: SparkSession, options: Options) -> int:
    """Run the data tests on the stored marts. Errors fail the command; warnings do not."""
    lake = _get_lake(spark, options)
    marts = {
        mart: gold.table(lake, mart).require().read()
        for mart in data_tests.TESTED_MARTS
    }
    report = data_tests.report(lake, marts)
    if options.store_failures:
        data_tests.store_failures(lake, marts)
    report.show(truncate=False)
    return int(data_tests.has_errors(report))


def _publish(spark: SparkSession, options: Options) -> None:
    """Publish the daily mart rows that pass its data tests, and quarantine the rest."""
    lake = _get_lake(spark, options)
    data_tests.publish_gated(lake, DAILY, gold.table(lake, DAILY).require().read())


def _run(spark: SparkSession, options: Options) -> None:
    """Land responses, load all new raw files and refresh the marts."""
    end_to_end.run(
        _get_lake(spark, options), _read_responses(spark, options), options.run_date
    )


def _stream(spark: SparkSession, options: Options) -> None:
    """Run a streaming job on the data that has arrived since its last run."""
    lake = _get_lake(spark, options)
    if options.name in RAW_STREAMS:
        RAW_STREAMS[options.name](lake)
    else:
        readings = lake.bronze.require().read_stream(
            whole_loads=options.name not in UNORDERED_STREAMS
        )
        BRONZE_STREAMS[options.name](lake, readings)


def _report(spark: SparkSession, options: Options) -> None:
    """Compute a report, audit or model result and store it in the reports layer."""
    locations = {name: getattr(options, name) for name in reporting.OUTSIDE_INPUTS}
    reporting.store_report(_get_lake(spark, options), options.name, **locations).show()


def _query(spark: SparkSession, options: Options) -> None:
    """Run a job or report on an export, in a sandbox."""
    result = options.function(spark, options.export)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _resolve_query_function(name: str) -> Callable[[SparkSession, str], DataFrame]:
    try:
        return pkgutil.resolve_name(f"stationlake.{name}_query")
    except (ImportError, AttributeError) as error:
        raise argparse.ArgumentTypeError(
            f"there is no function stationlake.{name}_query"
        ) from error


def _parse_location(text: str) -> str:
    if not text.strip():
        raise argparse.ArgumentTypeError("must not be empty")
    return text


def _add_name_argument(
    command: argparse.ArgumentParser, functions: Mapping[str, Callable]
) -> None:
    """Add a ``name`` argument that selects one of ``functions``, and list their summaries in the help text."""
    command.add_argument(
        "name", choices=functions, metavar="name", help="one of those listed below"
    )
    command.epilog = "\n".join(
        f"{name:22}{get_doc_summary(function)}" for name, function in functions.items()
    )
    command.formatter_class = argparse.RawDescriptionHelpFormatter


def _add_settings_arguments(command: argparse.ArgumentParser) -> None:
    settings = command.add_argument_group(
        "settings", "They are stored with the environment and hold for later jobs."
    )
    settings.add_argument(
        "--city", help="the marts' ciudad; rebuild them in full after changing it"
    )
    settings.add_argument(
        "--strict-coordinates",
        action=argparse.BooleanOptionalAction,
        help="let a non-numeric coordinate fail the view",
    )


def _add_intake_commands(add: AddCommand) -> None:
    _add_settings_arguments(add("init", _init))
    land = add("land", _land, in_lake=False)
    land.add_argument(
        "--responses",
        required=True,
        type=_parse_location,
        help="Parquet data of fetched responses",
    )
    land.add_argument(
        "--raw-zone",
        required=True,
        type=_parse_location,
        help="the folder for the raw files",
    )

    load = add("load-hour", _load_hour, in_lake=False)
    load.add_argument(
        "--input",
        type=_parse_location,
        help="the raw zone or a city's folder in it; with --root, optional",
    )
    target = load.add_mutually_exclusive_group(required=True)
    target.add_argument(
        "--root",
        type=_parse_location,
        help="the bronze table of an environment in this lake",
    )
    target.add_argument(
        "--table",
        type=_parse_location,
        help="the bronze table by its name in a metastore",
    )
    target.add_argument(
        "--output", type=_parse_location, help="the bronze table by its folder"
    )
    load.add_argument(
        "--environment", default=DEFAULT_ENVIRONMENT, help="default: %(default)s"
    )
    load.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        default=datetime.now(UTC),
        help="default: now",
    )
    load.add_argument(
        "--schema",
        type=Path,
        help="a JSON declaration of the fields, if not the usual 18",
    )

    for command in (add("backfill", _backfill), add("load-new", _load_new)):
        command.add_argument(
            "--days", nargs="+", type=date.fromisoformat, help="default: all folders"
        )
    add("compact", _compact)
    add("withdraw", _withdraw)
    archive = add("archive", _archive)
    restore = add("restore", _restore)
    restore.add_argument(
        "--days",
        nargs="+",
        type=date.fromisoformat,
        help="days of landing; default: all",
    )
    for command in (archive, restore):
        command.add_argument(
            "--archive",
            required=True,
            type=_parse_location,
            help="the folder of the archive",
        )


def _add_mart_commands(add: AddCommand) -> None:
    refresh = add("refresh", _refresh)
    mart_names = [mart.name for mart in MARTS]
    _add_settings_arguments(refresh)
    refresh.add_argument(
        "--marts",
        nargs="+",
        choices=mart_names,
        default=mart_names,
        help="default: all",
    )
    refresh.add_argument(
        "--full-refresh", action="store_true", help="rebuild instead of merging"
    )
    refresh.add_argument(
        "--whole-weeks",
        action="store_true",
        help="never recompute a week from part of its rows",
    )
    refresh.add_argument(
        "--lookback-hours",
        type=int,
        help="also recompute this much of the stored hourly mart",
    )
    refresh.add_argument(
        "--strict-merge",
        action="store_true",
        help="fail if several rows claim a stored key",
    )
    for command in (refresh, add("upsert-latest", _upsert_latest)):
        command.add_argument(
            "--loaded-since",
            type=datetime.fromisoformat,
            help="take the rows loaded from then on",
        )

    add("test", _test).add_argument(
        "--store-failures", action="store_true", help="also store the failing rows"
    )
    add("publish", _publish)
    run = add("run", _run)
    run.add_argument(
        "--responses",
        required=True,
        type=_parse_location,
        help="Parquet data of fetched responses",
    )
    for command in (refresh, run):
        command.add_argument(
            "--run-date", type=date.fromisoformat, help="default: today in UTC"
        )


def _add_analysis_commands(add: AddCommand) -> None:
    add("sql", _sql).add_argument("statement", nargs="?")
    _add_name_argument(add("stream", _stream), RAW_STREAMS | BRONZE_STREAMS)
    report = add("report", _report)
    _add_name_argument(report, {name: spec.compute for name, spec in REPORTS.items()})
    for name in reporting.OUTSIDE_INPUTS:
        report.add_argument(
            f"--{name.replace('_', '-')}",
            type=_parse_location,
            help="Parquet data, if the report needs it",
        )

    query = add("query", _query, in_lake=False)
    query.add_argument(
        "function",
        type=_resolve_query_function,
        help="for example audits.intake.feed_health",
    )
    query.add_argument(
        "--export",
        required=True,
        type=_parse_location,
        help="the folder of the exported tables",
    )
    query.add_argument(
        "--output",
        type=_parse_location,
        help="a new folder for the result, which is otherwise shown",
    )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="stationlake", description="Jobs for a lake of air monitoring data."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add(name: str, job: Callable, in_lake: bool = True) -> argparse.ArgumentParser:
        command = subparsers.add_parser(name, help=job.__doc__, description=job.__doc__)
        command.set_defaults(job=job)
        if in_lake:
            command.add_argument(
                "--root",
                required=True,
                type=_parse_location,
                help="the folder that holds all environments",
            )
            command.add_argument(
                "--environment",
                default=DEFAULT_ENVIRONMENT,
                help="default: %(default)s",
            )
        return command

    for add_commands in (
        _add_intake_commands,
        _add_mart_commands,
        _add_analysis_commands,
    ):
        add_commands(add)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("stationlake").setLevel(logging.INFO)
    return options.job(session.start(), options) or 0
