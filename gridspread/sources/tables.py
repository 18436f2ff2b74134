"""Keyed Parquet tables. Writes only add files, so a failed job cannot corrupt existing rows.

Each table assumes a single writer. Readers may see a partial write while it is being committed;
retrying the write completes it without creating duplicates.
"""

import functools
import json
import math
import operator
import secrets
import uuid
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Collection
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from gridspread.functions.numeric import false_if_null
from gridspread.functions.times import ALL_TIME, Span, utc_day
from gridspread.sources import files, views
from gridspread.sources.archive import Archive
from gridspread.sources.schemas import DATE, STRING, extend_schema

FILE_BYTES = 128 << 20
# A row can be 30x larger during a sort than on disk, so a byte limit alone does not bound task memory.
FILE_ROWS = 2_000_000
_CODEC = "zstd"
_DAY = "utc_day"
_MONTH = "utc_month"
_LOAD = "load_id"


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return spark.range(0).selectExpr(*null_exprs).limit(0)


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema and key. If a ``time`` column is set, files are partitioned by its UTC month."""

    name: str
    schema: StructType
    key: tuple[str, ...]
    time: str | None = None

    @property
    def values(self) -> list[str]:
        return [name for name in self.schema.names if name not in self.key]


class Table(ABC):
    """A table stored in ``<location>/<name>``.

    Opening a table creates it if it is missing, and raises ``ValueError`` if its stored schema or key differs.
    """

    def __init__(self, spark: SparkSession, location: str, spec: TableSpec) -> None:
        self.spark = spark
        self.spec = spec
        self.path = f"{str(location).rstrip('/')}/{spec.name}"
        self._journal = files.Journal(spark, f"{self.path}/_journal")
        self._description = self._create_or_check()

    def _describe(self) -> dict:
        """Return the metadata to persist when the table is created."""
        columns = [
            [field.name, field.dataType.simpleString()] for field in self.spec.schema
        ]
        return {"columns": columns, "key": list(self.spec.key)}

    def _create_or_check(self) -> dict:
        metadata_path = f"{self.path}/_table.json"
        expected = self._describe()
        if not files.exists(self.spark, metadata_path):
            files.write_text(self.spark, metadata_path, json.dumps(expected))
            return expected
        stored = json.loads(files.read_text(self.spark, metadata_path))
        if any(stored[field] != expected[field] for field in ("columns", "key")):
            raise ValueError(f"{self.path} was created as {stored}, not as {expected}")
        return stored

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the table's current rows."""

    def expose(self) -> None:
        """Register the table as a temporary view in this session, refreshed after each write."""
        views.expose(self.spark, self.spec.name, self.path, self.read)

    def _conformed(self, rows: DataFrame, *extra_cols: str) -> DataFrame:
        """Cast ``rows`` to the table schema, keeping ``extra_cols``. A null key fails the write before it commits.

        This must be the last step before a write: Spark would push the null check down with any later filter.
        """

        def build_cast_expr(field: StructField) -> str:
            expr = f"`{field.name}`"
            if field.name in self.spec.key:
                expr = f"coalesce({expr}, raise_error('the key column {field.name} cannot be null'))"
            return f"CAST({expr} AS {field.dataType.simpleString()}) AS `{field.name}`"

        return rows.selectExpr(*map(build_cast_expr, self.spec.schema), *extra_cols)


def _parse_partition_month(folder: str) -> str:
    return folder.rpartition("=")[2]


class _AppendOnlyTable(Table):
    """A table partitioned by month, with each row tagged with the ID of the load that wrote it.

    Compaction starts a new generation of partition folders and records in the journal which older ones remain active.
    """

    def _layout(self) -> tuple[str, list[str]]:
        """Return the current write generation and all active partition folders, relative to ``path``."""
        record = self._journal.newest()
        generation = record.get("generation", "")
        return generation, record.get("kept", []) + self._folders_of(generation)

    def _folders_of(self, generation: str) -> list[str]:
        names = files.list_names(self.spark, self.path + generation)
        return [f"{generation}/{name}" for name in names if name.startswith(_MONTH)]

    def _read_folders(
        self, folders: Collection[str], **extra_cols: DataType
    ) -> DataFrame:
        schema = extend_schema(self.spec.schema, **{_LOAD: STRING}, **extra_cols)
        if not folders:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *(self.path + folder for folder in folders)
        )

    def _scan(self, span: Span) -> DataFrame:
        return self._scan_files(span)

    def _scan_files(self, span: Span, **extra_cols: DataType) -> DataFrame:
        """Read the rows within ``span``, pruning other months' partitions before their files are listed."""

        def overlaps_span(folder: str) -> bool:
            month_bounds = np.datetime64(
                _parse_partition_month(folder), "M"
            ) + np.arange(2)
            return span.overlaps(*month_bounds.astype("datetime64[us]").astype(int))

        return self._read_folders(
            list(filter(overlaps_span, self._layout()[1])), **extra_cols
        ).filter(self._within(span))

    def has_files(self) -> bool:
        return bool(self._layout()[1])

    def count_files(self) -> int:
        return sum(
            n_files for n_files, _ in self._month_sizes(self._layout()[1]).values()
        )

    def _is_daily(self) -> bool:
        return self.spec.schema[self.spec.time].dataType == DATE

    def _within(self, span: Span) -> Column:
        if self.spec.time is None:
            return F.lit(True)
        return (
            span.touches(self.spec.time, utc_day)
            if self._is_daily()
            else span.holds(self.spec.time)
        )

    def _day(self) -> Column:
        if self.spec.time is None:
            return F.date_from_unix_date(F.lit(0))
        return F.col(self.spec.time) if self._is_daily() else utc_day(self.spec.time)

    def _append(
        self, rows: DataFrame, load_id: str | None = None, rebalance: bool = True
    ) -> str:
        rows = self._conformed(rows)
        if rebalance:
            # Rebalance by day to coalesce small partitions and split large ones, producing evenly sized files.
            rows = rows.withColumn(_DAY, self._day()).hint("rebalance", _DAY).drop(_DAY)
        return self._write(rows, load_id)

    def _write(self, conformed_df: DataFrame, load_id: str | None = None) -> str:
        """Append the rows and return the load ID. Each task writes one file per month in its data."""
        load_id = load_id or uuid.uuid4().hex
        output_df = conformed_df.withColumns(
            {_MONTH: F.trunc(self._day(), "month"), _LOAD: F.lit(load_id)}
        )
        writer = output_df.write.option("compression", _CODEC)
        # With the default attempt ID, the commit would also publish task files left by a killed run.
        writer.option("mapreduce.job.application.attempt.id", secrets.randbits(31))
        writer.parquet(self.path + self._layout()[0], mode="append", partitionBy=_MONTH)
        views.refresh(self.spark, self.path)
        return load_id

    def _month_sizes(self, folders: Collection[str]) -> dict[str, list[int]]:
        """Return the file count and total bytes for each month."""
        sizes = defaultdict(list)
        for folder in folders:
            sizes[_parse_partition_month(folder)].append(
                files.get_file_count_and_size(self.spark, self.path + folder)
            )
        return {
            month: list(map(sum, zip(*folder_sizes)))
            for month, folder_sizes in sizes.items()
        }

    def _month_rows(self, folders: Collection[str]) -> dict[str, int]:
        month = F.trunc(self._day(), "month").cast("string")
        return dict(self._read_folders(folders).groupBy(month).count().collect())

    def compact(self, target_file_bytes: int = FILE_BYTES) -> list[str]:
        """Compact months with at least twice the files needed at ``target_file_bytes`` or ``FILE_ROWS`` per file.

        Readers switch atomically once all new files are written, so an interrupted run leaves the table unchanged.
        Returns the obsolete folders, which are left in place for in-flight readers.
        """
        folders = self._layout()[1]
        last_compaction_sizes = self._journal.newest().get("sizes", {})
        sizes = self._month_sizes(folders)
        candidates = [
            month
            for month, (n_files, n_bytes) in sizes.items()
            if n_files >= 2 * math.ceil(n_bytes / target_file_bytes)
            and last_compaction_sizes.get(month) != [n_files, n_bytes]
        ]
        n_rows = self._month_rows(
            [
                folder
                for folder in folders
                if _parse_partition_month(folder) in candidates
            ]
        )
        files_needed = {
            month: max(
                sizes[month][1] / target_file_bytes, n_rows.get(month, 0) / FILE_ROWS
            )
            for month in candidates
        }
        compaction_plan = {
            month: n_files
            for month, n_files in files_needed.items()
            if sizes[month][0] >= 2 * math.ceil(n_files)
        }
        if not compaction_plan:
            return []
        replaced, retained = (
            [
                folder
                for folder in folders
                if (_parse_partition_month(folder) in compaction_plan) == rewrite
            ]
            for rewrite in (True, False)
        )
        generation = f"/generation={uuid.uuid4().hex}"
        # Split a month by key range only if it needs multiple files.
        needs_split = (
            F.col(_MONTH)
            .cast("string")
            .isin([month for month in compaction_plan if compaction_plan[month] > 1])
        )
        range_cols = _MONTH, F.when(needs_split, F.struct(*self.spec.key))
        (
            self._read_folders(replaced)
            .withColumn(_MONTH, F.trunc(self._day(), "month"))
            .repartitionByRange(math.ceil(sum(compaction_plan.values())), *range_cols)
            .sortWithinPartitions(_MONTH, *self.spec.key)
            .write.parquet(
                self.path + generation, partitionBy=_MONTH, compression=_CODEC
            )
        )
        if self._month_sizes(self._layout()[1]) != sizes:
            raise RuntimeError(
                f"{self.path} was written to during its compaction, which was therefore abandoned"
            )
        compacted_sizes = self._month_sizes(retained + self._folders_of(generation))
        self._journal.append(
            generation=generation, kept=retained, sizes=compacted_sizes
        )
        views.refresh(self.spark, self.path)
        return [self.path + folder for folder in replaced]


class InsertOnlyTable(_AppendOnlyTable):
    """A table with first-write-wins semantics for each key.

    A new table can be seeded from the ``start_from`` archive, whose rows count as existing. The archive is saved in
    the table metadata, and an existing table always uses the saved value, so every caller sees the same rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        spec: TableSpec,
        start_from: Archive | None = None,
    ) -> None:
        self.archive = start_from
        super().__init__(spark, location, spec)
        archive_metadata = self._description.get("archive")
        self.archive = archive_metadata and Archive(**archive_metadata)

    def _describe(self) -> dict:
        return super()._describe() | {
            "archive": self.archive and self.archive._asdict()
        }

    def _scan(self, span: Span) -> DataFrame:
        table_df = super()._scan(span)
        if self.archive is None:
            return table_df
        archive_df = self.archive.read(self.spark, self.spec.schema).filter(
            self._within(span)
        )
        if self.has_files() and self.archive.may_have_grown(self.spark):
            archive_df = archive_df.join(table_df, list(self.spec.key), "left_anti")
        return table_df.unionByName(archive_df, allowMissingColumns=True)

    def read(self, span: Span = ALL_TIME) -> DataFrame:
        """Return the rows stored at the time of the call."""
        return self._scan(span).select(*self.spec.schema.names)

    def stored_keys(self, span: Span = ALL_TIME) -> DataFrame:
        """Return the existing keys, which inserts must skip."""
        return self._scan(span).select(*self.spec.key)

    def read_marked(
        self, load_ids: Collection[str], span: Span = ALL_TIME
    ) -> DataFrame:
        """Return the stored rows with an ``inserted`` flag that is true for rows written by ``load_ids``."""
        return self._scan(span).select(
            *self.spec.schema.names,
            false_if_null(F.col(_LOAD).isin(*load_ids)).alias("inserted"),
        )

    def insert_absent(
        self,
        rows: DataFrame | Callable[[DataFrame], DataFrame],
        span: Span = ALL_TIME,
        load_id: str | None = None,
    ) -> str:
        """Insert the ``rows`` within ``span`` whose keys are new, and return the load ID (generated by default).

        ``rows`` must be unique by key. Only existing rows within ``span`` are read for the comparison.

        If the rows are expensive to shuffle, pass a function that takes the existing keys and excludes them
        itself. The rows are then written by the tasks that compute them, so partition sizes should be bounded.
        """
        existing_keys = self.stored_keys(span)
        if callable(rows):
            return self._append(
                rows(existing_keys).filter(self._within(span)), load_id, rebalance=False
            )
        return self._append(
            rows.filter(self._within(span)).join(
                existing_keys, list(self.spec.key), "left_anti"
            ),
            load_id,
        )

    def insert_new(self, rows: DataFrame) -> str:
        """Append ``rows`` already known to have new keys, without a shuffle, and return the load ID.

        Each input partition should cover a narrow time range.
        """
        return self._write(self._conformed(rows))


class UpsertTable(_AppendOnlyTable):
    """A table that resolves each key to the row with the highest ``version``, regardless of write order."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        spec: TableSpec,
        version: str = "revision",
    ) -> None:
        super().__init__(spark, location, spec)
        self.version = version

    def read(self, span: Span = ALL_TIME) -> DataFrame:
        """Return the latest row for each key."""
        latest_values = (
            F.max_by(name, self.version).alias(name) for name in self.spec.values
        )
        return (
            self._scan(span)
            .groupBy(*self.spec.key)
            .agg(*latest_values)
            .select(*self.spec.schema.names)
        )

    def upsert(self, rows: DataFrame, span: Span = ALL_TIME) -> None:
        """Write the ``rows`` within ``span`` that have a new key or a higher version. Input keys must be unique."""
        incoming_df = rows.filter(self._within(span)).alias("offered")
        key_conditions = (
            F.col(f"offered.{name}") == F.col(f"stored.{name}")
            for name in self.spec.key
        )
        is_stale = F.col(f"offered.{self.version}") <= F.col(f"stored.{self.version}")
        join_condition = functools.reduce(operator.and_, key_conditions, is_stale)
        self._append(
            incoming_df.join(
                self._scan(span).alias("stored"), join_condition, "left_anti"
            )
        )

    def supersede(self, rows: DataFrame, span: Span = ALL_TIME) -> DataFrame:
        """Write the ``rows`` within ``span`` with a version above the span's current maximum, and read them back.

        ``rows`` must be unique by key. They are not shuffled, so each input partition should cover a narrow time
        range. Columns outside the table schema are also written, but are visible only in the returned DataFrame.
        """
        next_version = (self._scan(span).agg(F.max(self.version)).first()[0] or 0) + 1
        extra_cols = {
            field.name: field.dataType
            for field in rows.schema
            if field.name not in self.spec.schema.names
        }
        versioned_df = rows.filter(self._within(span)).withColumn(
            self.version, F.lit(next_version)
        )
        load_id = self._write(self._conformed(versioned_df, *extra_cols))
        return (
            self._scan_files(span, **extra_cols)
            .filter(F.col(_LOAD) == load_id)
            .select(*rows.columns)
        )


class SnapshotTable(Table):
    """A table that is fully replaced on each write. Readers see the latest committed snapshot."""

    def read(self, before: int | None = None) -> DataFrame:
        """Return the latest snapshot, or the latest with an edition below ``before``; empty if there is none."""
        for record in self._journal.newest_first():
            if before is None or record["edition"] < before:
                return self.spark.read.schema(self.spec.schema).parquet(
                    f"{self.path}/{record['folder']}"
                )
        return create_empty_df(self.spark, self.spec.schema)

    def replace(self, rows: DataFrame, edition: int | None = None) -> None:
        """Write ``rows`` as snapshot number ``edition``, by default the next. Numbers may repeat but not decrease."""
        if edition is None:
            edition = self._journal.newest().get("edition", -1) + 1
        folder = f"edition-{edition}-{uuid.uuid4().hex}"
        self._conformed(rows).write.parquet(f"{self.path}/{folder}")
        self._journal.append(edition=edition, folder=folder)
        views.refresh(self.spark, self.path)
