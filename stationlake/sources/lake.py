"""Storage layout of one environment: its raw zone, layers and stream checkpoints."""

from __future__ import annotations

import atexit
import json
import re
import uuid
from dataclasses import asdict, dataclass, replace
from datetime import datetime
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stationlake import schema
from stationlake.functions.periods import as_utc
from stationlake.plans.silver import CITY
from stationlake.session import configure
from stationlake.sources import exports, scratch
from stationlake.sources.folders import Folder
from stationlake.sources.tables import (
    DatePartitionedTable,
    LoadTable,
    register_external_table,
    save,
    sql_string_literal,
)

DEFAULT_ENVIRONMENT = "dev"

_SETTINGS_FILE = "settings.json"
_DERIVED_TABLES = "derived"


@dataclass(frozen=True)
class Settings:
    """Settings shared by an environment's jobs: the marts' ``ciudad``, and whether invalid coordinates fail a job."""

    city: str = CITY
    strict_coordinates: bool = False


def _validate_name_part(part: str) -> str:
    if not re.fullmatch(r"[A-Za-z0-9_]+", part):
        raise ValueError(
            f"{part!r} cannot be part of a namespace: use letters, digits and underscores"
        )
    return part


def bronze_table(
    spark: SparkSession,
    path: str,
    declared_schema: StructType = schema.DECLARED,
    sql_name: str | None = None,
) -> LoadTable:
    """Return the bronze table at ``path``. The declared schema must include ``objectid`` and ``fecha_carg``."""
    table_schema = StructType([*declared_schema, *schema.PROVENANCE])
    return LoadTable(
        configure(spark),
        path,
        table_schema,
        "fecha_carg",
        sql_name,
        clustered_by="objectid",
    )


@dataclass(frozen=True)
class Lake:
    """All tables of one environment.

    Each table is stored at ``<root>/<environment>/<layer>/<table>`` and registered in the catalog as
    ``<name>_<layer>_<environment>.<table>``.
    """

    spark: SparkSession
    root: str
    environment: str = DEFAULT_ENVIRONMENT
    name: str = "air_quality"

    def __post_init__(self) -> None:
        if not self.root:
            raise ValueError("a lake needs a root folder")
        for part in (self.name, self.environment):
            _validate_name_part(part)
        configure(self.spark)

    def create(self) -> Self:
        """Create the raw zone and the bronze tables if they do not exist. Jobs never create them implicitly."""
        Folder(self.spark, self.raw_zone).make()
        for table in (self.bronze, self.quarantine, self.loaded_files):
            table.create()
        return self

    def settings(self) -> Settings:
        """Return the environment's stored settings, or the defaults if there are none."""
        env_folder = Folder(self.spark, self.path())
        return (
            Settings(**json.loads(env_folder.read_text(_SETTINGS_FILE)))
            if env_folder.exists(_SETTINGS_FILE)
            else Settings()
        )

    def change_settings(self, **changes: object) -> None:
        """Persist the given settings for all later jobs. A value of ``None`` leaves that setting unchanged."""
        self.bronze.require()
        updated = replace(
            self.settings(),
            **{name: value for name, value in changes.items() if value is not None},
        )
        if updated != self.settings():
            Folder(self.spark, self.path()).write_text(
                _SETTINGS_FILE, json.dumps(asdict(updated))
            )

    def path(self, *parts: str) -> str:
        return "/".join((self.root.rstrip("/"), self.environment, *parts))

    def namespace(self, layer: str) -> str:
        return f"{self.name}_{layer}_{self.environment}"

    def derived_namespace(self, layer: str | None = None) -> str:
        """Return a derived table's namespace: gold (the default), silver, or gold suffixed with any other layer."""
        if layer in (None, "silver", "gold"):
            return self.namespace(layer or "gold")
        return f"{self.namespace('gold')}_{_validate_name_part(layer.strip())}"

    def create_namespace(self, layer: str, name: str | None = None) -> str:
        name = name or self.namespace(layer)
        location = Folder(self.spark, self.path(layer)).location()
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {sql_string_literal(location)}"
        )
        return name

    def save_derived(
        self, df: DataFrame, table: str, layer: str | None = None
    ) -> DataFrame:
        """Overwrite an unpartitioned table in a layer, register it in its ``derived_namespace``, and return it."""
        layer = _validate_name_part((layer or "gold").strip())
        _validate_name_part(table.replace("-", "_"))
        saved_df = save(df, self.path(layer, table))
        Folder(self.spark, self.path()).note(_DERIVED_TABLES, f"{layer}.{table}")
        self._register_derived(layer, table)
        return saved_df

    def register_derived(self) -> None:
        """Register all tables written by ``save_derived`` in the catalog."""
        for qualified_name in Folder(self.spark, self.path()).notes(_DERIVED_TABLES):
            self._register_derived(*qualified_name.split("."))

    def _register_derived(self, layer: str, table: str) -> None:
        view_name = f"{self.create_namespace(layer, self.derived_namespace(layer))}.{table.replace('-', '_')}"
        folder = Folder(self.spark, self.path(layer, table))
        if folder.has_match("*.parquet"):
            location = folder.location().replace("`", "``")
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {view_name} AS SELECT * FROM parquet.`{location}`"
            )

    def load_table(
        self,
        layer: str,
        table: str,
        table_schema: StructType,
        date_column: str | None = None,
    ) -> LoadTable:
        return LoadTable(self.spark, self.path(layer, table), table_schema, date_column)

    def dated_table(
        self, layer: str, table: str, table_schema: StructType, date_column: str
    ) -> DatePartitionedTable:
        return DatePartitionedTable(
            self.spark, self.path(layer, table), table_schema, date_column
        )

    def checkpoint(self, stream_name: str) -> str:
        return self.path("checkpoints", stream_name)

    @property
    def raw_zone(self) -> str:
        return self.path("landing")

    @property
    def bronze(self) -> LoadTable:
        sql_name = f"{self.namespace('bronze')}.readings"
        return bronze_table(
            self.spark, self.path("bronze", "readings"), sql_name=sql_name
        )

    @property
    def quarantine(self) -> LoadTable:
        return self.load_table("bronze", "quarantine", schema.QUARANTINE)

    @property
    def loaded_files(self) -> LoadTable:
        return self.load_table("bronze", "loaded_files", schema.LOADED_FILES)

    @property
    def withdrawn(self) -> LoadTable:
        return self.load_table("bronze", "withdrawn", schema.WITHDRAWN)

    def register_bronze(self) -> str:
        """Register all bronze data in the catalog and return the name to query it by."""
        table = self.bronze.require()
        self.create_namespace("bronze")
        table.register()
        return table.sql_name

    def append_readings(self, df: DataFrame, load_id: str | None = None) -> DataFrame:
        """Append one load to bronze, with ``loaded_at`` set to the current timestamp, and return it."""
        return self.bronze.append(
            df.withColumn("loaded_at", F.current_timestamp()), load_id
        )


@dataclass(frozen=True)
class Sandbox(Lake):
    """A lake in the shared scratch folder, for running jobs on an export without affecting a real environment.

    If ``history`` is set, the bronze view unions the readings at that path with the sandbox's own loads.
    Historical readings are limited to those loaded before ``as_of``, and are read in place, never copied.
    """

    history: str | None = None
    as_of: datetime | None = None

    def register_bronze(self) -> str:
        sandbox_table = super().register_bronze()
        if self.history is None:
            return sandbox_table
        history_table, union_view = (
            f"{self.namespace('bronze')}.{table}"
            for table in ("history", "all_readings")
        )
        register_external_table(
            history_table, Folder(self.spark, self.history), schema.READINGS
        )
        columns = ", ".join(schema.READINGS.names)
        as_of_filter = (
            f"loaded_at < TIMESTAMP '{as_utc(self.as_of).isoformat()}'"
            if self.as_of
            else "true"
        )
        self.spark.sql(f"""CREATE OR REPLACE VIEW {union_view} AS
                SELECT {columns}, to_date(fecha_carg) AS {schema.DAY_COLUMN} FROM {history_table} WHERE {as_of_filter}
                UNION ALL SELECT {columns}, {schema.DAY_COLUMN} FROM {sandbox_table}""")
        return union_view


def sandbox(spark: SparkSession, data_dir: str | None = None) -> Sandbox:
    """Create a sandbox that is removed on exit. Bronze starts with the export's readings, or empty without one."""
    root = scratch.create_scratch_folder(spark, "sandbox").path
    history_path = exports.readings_path(data_dir) if data_dir else None
    lake = Sandbox(
        spark, root, name=f"sandbox_{uuid.uuid4().hex[:12]}", history=history_path
    )

    @atexit.register
    def drop_sandbox_namespaces() -> None:
        if SparkSession.getActiveSession():
            for namespace in spark.sql(
                f"SHOW DATABASES LIKE '{lake.name}_*'"
            ).collect():
                spark.sql(f"DROP DATABASE IF EXISTS {namespace[0]} CASCADE")

    return lake.create()
