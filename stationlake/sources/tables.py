"""The two Parquet table types that the jobs maintain: appended by load, or merged by date partition.

Both are plain partitioned folders that any Parquet reader can read. A write can be interrupted at any
point and safely retried. Each table supports only one writer at a time.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import Self

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from stationlake.operators.merge import MergeRule, upsert, semi_join
from stationlake.schema import DAY_COLUMN
from stationlake.session import tune_partitions
from stationlake.sources.folders import Folder, WorkFolder

logger = logging.getLogger(__name__)

# By default, a file stream ignores files that are more than a week older than the latest one.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}
# Process a backlog in bounded micro-batches, each committed separately.
BOUNDED_BATCH_OPTIONS = {"maxBytesPerTrigger": str(256 * 2**30)}

# A large network's descriptions exceed Parquet's default dictionary size and would fall back to plain encoding.
_PARQUET_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.dictionary.page.size": str(8 * 2**20),
}

# Tolerate one extra file per this many rows before a shuffle to compact the output is worth its cost.
_ROWS_PER_FILE = 100_000

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_SQL_NAMES = "sql_name"


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as empty."""
    null_exprs = [
        f"cast(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.range(1).selectExpr(*null_exprs).limit(0)


def sql_string_literal(text: str) -> str:
    """Quote and escape ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_external_table(
    name: str, folder: Folder, schema: StructType, partition_columns: Sequence[str] = ()
) -> None:
    """Register a Parquet folder and its current partitions in the catalog as an external table.

    Only the first registration scans the whole folder. Later calls list its top level and sync the differences.
    """
    spark = folder.spark
    if not spark.catalog.tableExists(name):
        partition_clause = (
            f"PARTITIONED BY ({', '.join(partition_columns)})"
            if partition_columns
            else ""
        )
        storage_clause = f"USING parquet {partition_clause} LOCATION {sql_string_literal(folder.location())}"
        spark.sql(f"CREATE TABLE {name} ({schema.toDDL()}) {storage_clause}")
        if partition_columns:
            spark.catalog.recoverPartitions(name)
    elif partition_columns:
        in_storage = set(folder.names(pattern=f"{partition_columns[0]}=*"))
        in_catalog = {
            row.partition.partition("/")[0]
            for row in spark.sql(f"SHOW PARTITIONS {name}").collect()
        }
        _add_partitions(name, folder, in_storage - in_catalog, partition_columns)
        if in_catalog - in_storage:
            spark.sql(
                f"ALTER TABLE {name} DROP IF EXISTS {', '.join(map(_partition_sql, in_catalog - in_storage))}"
            )
        spark.catalog.refreshTable(name)


def _partition_sql(path: str) -> str:
    levels = (level.split("=") for level in path.split("/"))
    assignments = (
        f"{column} = {'NULL' if value == _NULL_PARTITION else sql_string_literal(value)}"
        for column, value in levels
    )
    return f"PARTITION ({', '.join(assignments)})"


def _add_partitions(
    name: str,
    folder: Folder,
    top_level_dirs: Iterable[str],
    partition_columns: Sequence[str],
) -> None:
    """Add the partitions under the given top-level folders to the catalog."""
    subpartition_glob = "".join(f"/{column}=*" for column in partition_columns[1:])
    if paths := [
        path
        for top_level_dir in top_level_dirs
        for path in folder.matches(top_level_dir + subpartition_glob)
    ]:
        folder.spark.sql(
            f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(map(_partition_sql, paths))}"
        )


def get_table_location(spark: SparkSession, name: str) -> str:
    """Return the storage location of a catalog table."""
    return (
        spark.sql(f"DESCRIBE TABLE EXTENDED {name}")
        .filter("col_name = 'Location'")
        .first()
        .data_type
    )


def collect_distinct_dates(df: DataFrame, column: str) -> list[str]:
    """Collect a column's distinct dates in ascending order. The result is bounded by date range, not row count."""
    dates_df = df.select(F.to_date(column).alias("day")).dropna().distinct()
    return sorted(
        row.day for row in dates_df.select(F.col("day").cast("string")).collect()
    )


def is_clustered_by_date(df: DataFrame, column: str) -> bool:
    """Return whether ``df`` is clustered by date well enough to write few files without a shuffle."""
    grouped = df.select(
        F.spark_partition_id().alias("task"), F.to_date(column).alias("day")
    ).groupBy("task", "day")
    writes_few_files = (
        F.count("*") <= F.count_distinct("day") + F.sum("count") / _ROWS_PER_FILE
    )
    return bool(grouped.count().agg(writes_few_files).first()[0])


def save(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the unpartitioned table at ``path`` with ``df`` and return the saved data."""
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _rebalance_by_date(
    df: DataFrame, partition_column: str, date_column: str
) -> DataFrame:
    """Rebalance by date, so a small partition is written as one file and a large one is split across tasks."""
    return df.withColumn(partition_column, F.to_date(date_column)).hint(
        "rebalance", partition_column
    )


def _partitioned_writer(df: DataFrame, *partition_columns: str) -> DataFrameWriter:
    return df.write.options(**_PARQUET_WRITE_OPTIONS).partitionBy(*partition_columns)


class _MutableTable:
    """Base class for recoverable changes to a table's partitions.

    A change is first written in full to a hidden staging folder and marked ready. Only then is it applied
    to the table, in idempotent steps. A failure during staging leaves the table unchanged, and a change
    interrupted after that is completed by ``recover``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        stored_schema: StructType,
        partition_columns: list[str],
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self._stored_columns = stored_schema
        self._partitions = partition_columns

    def require(self) -> Self:
        """Raise if the table does not exist, so that a mistyped path neither reads as empty nor creates a new table."""
        self.folder.require()
        return self

    def recover(self) -> None:
        """Apply any change that an earlier run staged but did not finish."""
        for staging_dir in self.folder.names(pattern="_merge-*"):
            if self.folder.exists(f"{staging_dir}/_READY") and not self.folder.exists(
                f"{staging_dir}/_APPLIED"
            ):
                logger.warning(
                    "completing %s, which an earlier run left in %s",
                    staging_dir,
                    self.folder.path,
                )
                self._apply(staging_dir)
                self.folder.touch(f"{staging_dir}/_APPLIED")

    @contextmanager
    def _change(self) -> Iterator[WorkFolder]:
        self.recover()
        with WorkFolder(
            self.spark, self.folder.path, "_merge"
        ).removed_on_failure() as staging:
            yield staging
        staging.touch("_READY")
        self._apply(staging.name)
        staging.remove("_READY")
        staging.remove()

    def _rewrite(self, paths: Iterable[str], df: DataFrame) -> None:
        """Overwrite the partitions at ``paths`` with ``df``, truncating those it has no rows for. Does not shuffle."""
        with self._change() as staging:
            _partitioned_writer(df, *self._partitions).parquet(staging.join("merged"))
            for path in set(paths) - set(self._paths_in(f"{staging.name}/merged")):
                staging.touch(f"emptied/{path}")

    def _paths_in(self, relative_path: str) -> list[str]:
        pattern = "/".join(
            [relative_path, *(f"{column}=*" for column in self._partitions)]
        )
        return [
            path.removeprefix(f"{relative_path}/")
            for path in self.folder.matches(pattern)
        ]

    def _apply(self, staging_dir: str) -> None:
        if self._paths_in(f"{staging_dir}/merged"):
            merged_df = self.spark.read.schema(self._stored_columns).parquet(
                self.folder.join(f"{staging_dir}/merged")
            )
            writer = _partitioned_writer(merged_df, *self._partitions).option(
                "partitionOverwriteMode", "dynamic"
            )
            writer.parquet(self.folder.path, mode="overwrite")
        for path in self._paths_in(f"{staging_dir}/emptied"):
            writer = empty_dataframe(
                self.spark, self._stored_columns
            ).write.partitionBy(self._partitions)
            writer.option("partitionOverwriteMode", "static").parquet(
                self.folder.join(path), mode="overwrite"
            )
            self.folder.touch(f"{path}/_SUCCESS")


class LoadTable(_MutableTable):
    """A table that is appended to one load at a time. Each load is a folder that is committed atomically.

    If ``date_column`` is set, each load is partitioned by that column's date. The registered ``sql_name`` is
    stored in the table folder, so later loads from any writer are visible to the catalog table and its views.
    Rows are sorted within partitions by ``clustered_by``, so that repeated text compresses well in the shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        date_column: str | None = None,
        sql_name: str | None = None,
        clustered_by: str | None = None,
    ) -> None:
        partition_schema = StructType(
            [
                StructField("load", StringType()),
                *[StructField(DAY_COLUMN, DateType())] * bool(date_column),
            ]
        )
        super().__init__(
            spark,
            path,
            StructType([*schema, *partition_schema]),
            partition_schema.names,
        )
        self.columns = schema
        self.dated_by = date_column
        self.sql_name = sql_name
        self.clustered_by = clustered_by

    def create(self) -> LoadTable:
        """Create an empty table if it does not exist."""
        self.folder.make()
        return self

    def has_loads(self) -> bool:
        return self.folder.has_match("load=*")

    def load_ids(self) -> list[str]:
        return [
            name.removeprefix("load=") for name in self.folder.names(pattern="load=*")
        ]

    def read(self, load_id: str | None = None) -> DataFrame:
        """Read the whole table, or only the given load."""
        path = self.folder.join(f"load={load_id}" if load_id else "")
        return self.spark.read.schema(self.columns).parquet(
            path, recursiveFileLookup=True
        )

    def read_partitioned(self) -> DataFrame:
        """Read the whole table with its partition columns, which allows partition pruning."""
        return self.spark.read.schema(self._stored_columns).parquet(self.folder.path)

    def read_dates(self, dates: Sequence[str]) -> DataFrame:
        """Read rows from all loads whose date is null or in ``dates``. All other date partitions are pruned."""
        df = self.read_partitioned()
        return df.filter(
            F.col(DAY_COLUMN).isin(list(dates)) | F.col(DAY_COLUMN).isNull()
        ).selectExpr(*self.columns.names)

    def read_stream(self, whole_loads: bool = True) -> DataFrame:
        """Stream the table. With ``whole_loads``, each batch has all new loads in full; otherwise its size is capped."""
        options = (
            UNLIMITED_FILE_AGE_OPTIONS
            if whole_loads
            else UNLIMITED_FILE_AGE_OPTIONS | BOUNDED_BATCH_OPTIONS
        )
        reader = self.spark.readStream.schema(self.columns).options(**options)
        return reader.parquet(self.folder.path, recursiveFileLookup=True)

    def delete(self, condition: Column, partitions_df: DataFrame) -> None:
        """Delete rows matching ``condition`` from the partitions in ``partitions_df``, leaving others untouched."""
        self.recover()
        levels = (
            F.expr(f"'{name}=' || ifnull(string({name}), '{_NULL_PARTITION}')")
            for name in self._partitions
        )
        path = F.concat_ws("/", *levels)
        paths = [row[0] for row in partitions_df.select(path).distinct().collect()]
        self._rewrite(
            paths,
            self.read_partitioned().filter(
                path.isin(paths) & ~condition.eqNullSafe(True)
            ),
        )
        for name in self._sql_names():
            self.spark.catalog.refreshTable(name)

    def append(self, df: DataFrame, load_id: str | None = None) -> DataFrame:
        """Append ``df`` as one load, unless ``load_id`` already exists, and return the stored load.

        Columns are matched by name and cast to the table schema. Missing nullable columns are filled with null.
        """
        self.require()
        load_id = load_id or uuid.uuid4().hex
        if self.folder.exists(f"load={load_id}"):
            logger.info(
                "%s already has load %s, so nothing is added", self.folder.path, load_id
            )
        else:
            input_columns = set(df.columns)
            conformed_df = df.selectExpr(
                *(_cast_column_sql(field, input_columns) for field in self.columns)
            )
            if self.clustered_by:
                conformed_df = conformed_df.sortWithinPartitions(self.clustered_by)
            writer = (
                _partitioned_writer(
                    _rebalance_by_date(conformed_df, DAY_COLUMN, self.dated_by),
                    DAY_COLUMN,
                )
                if self.dated_by
                else conformed_df.write
            )
            with WorkFolder(
                self.spark, self.folder.path, "_incoming"
            ).removed_on_failure() as staging:
                writer.parquet(staging.path, mode="append")
            self.folder.move(staging.name, f"load={load_id}")
            logger.info("appended load %s to %s", load_id, self.folder.path)
        for name in self._sql_names():
            _add_partitions(name, self.folder, [f"load={load_id}"], self._partitions)
        return self.read(load_id)

    def register(self) -> None:
        """Register the table and its current loads in the catalog as ``sql_name``."""
        self.require().folder.note(_SQL_NAMES, self.sql_name)
        register_external_table(
            self.sql_name, self.folder, self._stored_columns, self._partitions
        )

    def _sql_names(self) -> list[str]:
        names = {self.sql_name, *self.folder.notes(_SQL_NAMES)} - {None}
        return [name for name in names if self.spark.catalog.tableExists(name)]


def _cast_column_sql(field: StructField, input_columns: set[str]) -> str:
    expr = f"`{field.name}`" if field.name in input_columns else "NULL"
    if not field.nullable:
        expr = f"coalesce({expr}, raise_error('{field.name} is required'))"
    return f"cast({expr} AS {field.dataType.simpleString()}) AS `{field.name}`"


class DatePartitionedTable(_MutableTable):
    """A table partitioned by the date of one of its columns. Supports overwrites and merges."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, date_column: str
    ) -> None:
        is_date = isinstance(schema[date_column].dataType, DateType)
        self.columns = schema
        self.dated_by = date_column
        self.partition = date_column if is_date else DAY_COLUMN
        stored_schema = (
            schema
            if is_date
            else StructType([*schema, StructField(DAY_COLUMN, DateType())])
        )
        super().__init__(spark, path, stored_schema, [self.partition])

    def dates(self) -> list[str]:
        """Return the dates of the non-empty partitions, in ascending order."""
        truncated_paths = (
            path.removesuffix("/_SUCCESS")
            for path in self.folder.matches(f"{self.partition}=*/_SUCCESS")
        )
        empty_dates = {
            path.partition("=")[2]
            for path in truncated_paths
            if not self.folder.has_match(f"{path}/*.parquet")
        }
        return [day for day in self._dates_in("") if day not in empty_dates]

    def is_built(self) -> bool:
        """Return whether the last ``overwrite`` completed and the table has rows."""
        return self.folder.exists("_SUCCESS") and bool(self.dates())

    def read(self, dates: Sequence[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given dates without listing the files of other partitions."""
        if dates is not None:
            return self._read("", sorted(set(dates) & set(self.dates())))
        return (
            self._read("")
            if self.folder.exists()
            else empty_dataframe(self.spark, self.columns)
        )

    def overwrite(self, df: DataFrame, in_place: bool = False) -> None:
        """Overwrite the whole table. If ``is_clustered_by_date`` holds, pass ``in_place`` to skip the shuffle."""
        writer = _partitioned_writer(self._placed(df, in_place), self.partition)
        writer.option("partitionOverwriteMode", "static").parquet(
            self.folder.path, mode="overwrite"
        )
        self.folder.touch("_SUCCESS")
        logger.info("built %s in full", self.folder.path)

    def merge(
        self, updates_df: DataFrame, merge_key: Sequence[str], rule: MergeRule = upsert
    ) -> list[str]:
        """Insert rows with new keys, and resolve rows with existing keys using ``rule``.

        The merge key must determine the date. Only partitions with a matching key are rewritten. Insert-only
        partitions have new files appended, and all other partitions are neither read nor written.
        Returns the dates of the updates.
        """
        with self._change() as staging:
            self._prepare(staging, updates_df, merge_key, rule)
            return self._dates_in(f"{staging.name}/updates")

    def insert(self, df: DataFrame) -> list[str]:
        """Like ``merge``, but for rows whose keys are known to be new. No existing rows are read."""
        with self._change() as staging:
            self._stage(staging, df)
            return self._dates_in(f"{staging.name}/updates")

    def replace_dates(
        self, dates: Sequence[str], df: DataFrame, kept: DataFrame | None = None
    ) -> None:
        """Overwrite the given date partitions with ``df`` and ``kept``, truncating those that get no rows.

        ``kept`` holds existing rows to retain. They are already clustered by date, so they are not shuffled.
        """
        output_df = self._placed(df)
        if kept is not None:
            output_df = output_df.unionByName(self._placed(kept, in_place=True))
        self._rewrite((f"{self.partition}={day}" for day in dates), output_df)

    def register(self, name: str) -> None:
        """Register the table and its current partitions in the catalog."""
        register_external_table(
            name, self.folder, self._stored_columns, self._partitions
        )

    def _stage(self, staging: WorkFolder, updates_df: DataFrame) -> None:
        self._writer(updates_df).parquet(staging.join("updates"))

    def _prepare(
        self,
        staging: WorkFolder,
        updates_df: DataFrame,
        merge_key: Sequence[str],
        rule: MergeRule,
    ) -> None:
        self._stage(staging, updates_df)
        staged_path = f"{staging.name}/updates"
        if overlapping_dates := sorted(
            set(self._dates_in(staged_path)) & set(self.dates())
        ):
            existing_df = self._read("", overlapping_dates)
            incoming_df = self._read(staged_path, overlapping_dates)
            tune_partitions(existing_df.unionByName(incoming_df))
            matched_df = semi_join(existing_df, incoming_df, merge_key)
            if matched_dates := collect_distinct_dates(matched_df, self.dated_by):
                merged_df = rule(
                    self._read("", matched_dates),
                    self._read(staged_path, matched_dates),
                    merge_key,
                )
                self._writer(merged_df).parquet(staging.join("merged"))

    def _apply(self, staging_dir: str) -> None:
        rewritten_dates = self._dates_in(f"{staging_dir}/merged")
        insert_only_dates = sorted(
            set(self._dates_in(f"{staging_dir}/updates")) - set(rewritten_dates)
        )
        super()._apply(staging_dir)
        for day in insert_only_dates:
            partition = f"{self.partition}={day}"
            staged_path = f"{staging_dir}/updates/{partition}"
            if self.folder.exists(partition):
                for file in self.folder.names(staged_path):
                    self.folder.move(f"{staged_path}/{file}", f"{partition}/{file}")
            else:
                self.folder.move(staged_path, partition)
        logger.info(
            "merged into %s: rewrote the dates %s and added to %s",
            self.folder.path,
            rewritten_dates,
            insert_only_dates,
        )

    def _dates_in(self, relative_path: str) -> list[str]:
        prefix = f"{self.partition}="
        return [
            name.removeprefix(prefix)
            for name in self.folder.names(relative_path, f"{prefix}*")
        ]

    def _read(
        self, relative_path: str, dates: Sequence[str] | None = None
    ) -> DataFrame:
        base_path = self.folder.join(relative_path)
        paths = (
            [base_path]
            if dates is None
            else [f"{base_path}/{self.partition}={day}" for day in dates]
        )
        if not paths:
            return empty_dataframe(self.spark, self.columns)
        df = (
            self.spark.read.schema(self._stored_columns)
            .option("basePath", base_path)
            .parquet(*paths)
        )
        return df.selectExpr(*self.columns.names)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return _partitioned_writer(self._placed(df), self.partition)

    def _placed(self, df: DataFrame, in_place: bool = False) -> DataFrame:
        df = df.selectExpr(*self.columns.names)
        if in_place:
            return df.withColumn(self.partition, F.to_date(self.dated_by))
        return _rebalance_by_date(df, self.partition, self.dated_by)
