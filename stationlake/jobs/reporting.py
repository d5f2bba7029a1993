"""Run a report from the catalog against a lake."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import ExitStack

from pyspark.sql import DataFrame

from stationlake import schema
from stationlake.catalog import REPORTS
from stationlake.jobs import gold, silver_view
from stationlake.plans.marts import MARTS, Mart
from stationlake.sources import raw_files
from stationlake.sources.lake import Lake

# External Parquet inputs maintained by the poller, the scheduler and users, respectively.
OUTSIDE_INPUTS = {
    "responses": schema.RESPONSES,
    "job_runs": schema.JOB_RUNS,
    "declared_tests": schema.DECLARED_TESTS,
}


def store_report(lake: Lake, name: str, **locations: str | None) -> DataFrame:
    """Compute a report, overwrite its table in the reports layer, and return that table.

    ``locations`` gives the path of each of the ``OUTSIDE_INPUTS`` that the report requires. An input may
    also be another report, which must already be stored.
    """
    report = REPORTS[name]
    if missing := [
        input_name
        for input_name in report.inputs
        if input_name in OUTSIDE_INPUTS and not locations.get(input_name)
    ]:
        raise ValueError(
            f"the report {name} needs the location of {' and '.join(missing)}"
        )

    def read_input(input_name: str) -> DataFrame | Mapping[Mart, DataFrame]:
        match input_name:
            case "readings":
                return lake.bronze.require().read().select(*schema.READINGS.names)
            case "lines":
                return exit_stack.enter_context(
                    raw_files.read_all(lake.spark, lake.raw_zone)
                )
            case "measurements":
                return silver_view.publish(lake)
            case "marts":
                return {mart: gold.table(lake, mart).require().read() for mart in MARTS}
            case _ if input_name in REPORTS:
                return lake.spark.read.parquet(lake.path("reports", input_name))
        return lake.spark.read.schema(OUTSIDE_INPUTS[input_name]).parquet(
            locations[input_name]
        )

    with ExitStack() as exit_stack:
        return lake.save_derived(
            report.compute(*map(read_input, report.inputs)), name, "reports"
        )
