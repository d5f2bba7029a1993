"""Registry of the reports and streaming jobs that can run on a lake, keyed by CLI name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from stationlake.audits import intake, readings, refreshes
from stationlake.jobs import data_tests
from stationlake.models import faults, forecast, imputation, labels, profiles
from stationlake.reports import (
    limits,
    network,
    pollution,
    sketches,
    spatial,
    stations,
    trends,
)
from stationlake.streaming import alerts, dedup, ingest, live_marts, monitor, windows


@dataclass(frozen=True)
class Report:
    """A report function and the names of its input tables, which ``jobs.reporting`` resolves."""

    compute: Callable[..., DataFrame]
    inputs: tuple[str, ...] = ("readings",)


REPORTS = {
    "feed-health": Report(intake.feed_health, ("responses",)),
    "schema-drift": Report(intake.schema_drift, ("lines",)),
    "unreadable-values": Report(intake.unparseable_values, ("lines",)),
    "files-missed": Report(intake.file_load_anomalies, ("lines", "job_runs")),
    "records-missed": Report(intake.record_load_coverage, ("lines", "job_runs")),
    "declared-tests": Report(
        data_tests.run_declared_tests, ("declared_tests", "readings")
    ),
    "coordinates": Report(readings.coordinate_audit),
    "duplicate-bias": Report(readings.duplicate_bias),
    "arrival-delays": Report(readings.arrival_delays),
    "declared-instruments": Report(readings.declared_vs_measured),
    "label-agreement": Report(readings.label_band_agreement),
    "merge-conflicts": Report(refreshes.merge_key_conflicts, ("measurements", "marts")),
    "reconciliation": Report(refreshes.reconcile, ("measurements", "marts")),
    "rows-lost": Report(
        refreshes.rows_behind_high_water_mark, ("readings", "job_runs")
    ),
    "weekly-damage": Report(
        refreshes.weekly_window_truncation, ("readings", "job_runs")
    ),
    "freshness": Report(refreshes.mart_freshness, ("readings", "job_runs")),
    "completeness": Report(stations.completeness),
    "outages": Report(stations.outages),
    "stuck-sensors": Report(stations.stuck_sensors),
    "latest-status": Report(stations.latest_status),
    "station-history": Report(stations.history),
    "identity-groups": Report(stations.identity_groups),
    "episodes": Report(pollution.find_episodes),
    "rolling-means": Report(pollution.compute_rolling_particle_means),
    "typical-week": Report(pollution.compute_hour_weekday_profile),
    "monthly-bands": Report(pollution.count_monthly_band_days),
    "filled-series": Report(pollution.interpolate_hourly_gaps),
    "correlations": Report(pollution.compute_pollutant_correlations),
    "baselines": Report(pollution.compute_clipped_baselines),
    "limit-exceedances": Report(limits.count_exceedances),
    "ozone-days": Report(limits.compute_daily_ozone_peaks),
    "network-hours": Report(network.compute_hourly_summary),
    "zones": Report(network.compute_zone_emission_summary),
    "worst-stations": Report(network.rank_worst_stations_weekly),
    "trends": Report(trends.compute_station_trends),
    "map": Report(spatial.compute_daily_grid_means),
    "neighbours": Report(spatial.compare_with_neighbours),
    "regional-episodes": Report(spatial.regional_episodes),
    "station-percentiles": Report(sketches.station_percentiles),
    "daily-summaries": Report(sketches.daily_summaries),
    "network-percentiles": Report(sketches.network_percentiles, ("daily-summaries",)),
    "distinct-readings": Report(sketches.distinct_readings),
    "profile-clusters": Report(profiles.cluster_profiles),
    "pm25-estimates": Report(imputation.impute_pm25),
    "no2-forecast": Report(forecast.forecast_no2),
    "predicted-labels": Report(labels.predict_labels),
    "fault-scores": Report(faults.compute_fault_scores),
}

# Streaming jobs that take the lake and read from its raw zone.
RAW_STREAMS = {"ingest": ingest.ingest, "ingest-to-hourly": ingest.ingest_to_hourly}

# Streaming jobs that take the lake and a streaming DataFrame of its bronze rows.
BRONZE_STREAMS = {
    "distinct-readings": dedup.distinct_readings,
    "hourly": windows.update_hourly_mart,
    "daily": live_marts.update_daily_mart,
    "weekly": live_marts.update_weekly_mart,
    "ozone": windows.update_ozone_means,
    "band-alerts": alerts.band_alerts,
    "load-monitor": monitor.update_load_monitor,
}
# Order-independent jobs, which can process a backlog in bounded micro-batches. The others need complete loads.
UNORDERED_STREAMS = ("daily", "weekly", "load-monitor")


def get_doc_summary(function: Callable) -> str:
    """Return the first docstring line of a report or streaming job."""
    return inspect.getdoc(function).splitlines()[0]
