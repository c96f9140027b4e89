"""Parquet table storage with atomic multi-table commits.

A change set writes its rows to new folders and then commits one small manifest that lists the folders
of every table, along with each job's progress. Readers use the latest manifest, so partial writes
are never visible, and a restarted job resumes from the position committed with its data.
Files are never overwritten or deleted. Only one application may write to a store at a time.
"""

from __future__ import annotations

import copy
import hashlib
import itertools
import json
import threading
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from concurrent.futures import Future
from contextlib import contextmanager
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, regexp_extract
from pyspark.sql.types import StructType

from ledgerlake import model
from ledgerlake.operators.frames import align_to_schema
from ledgerlake.operators.threads import side_by_side
from ledgerlake.sources.files import Folder
from ledgerlake.sources.ledger import Ledger, Source
from ledgerlake.sources.scratch import Output, resolve_output_folder, scratch_scope

_MANIFESTS_DIR = "manifests"
_PARTITION_COLUMN = "part"
_UNPARTITIONED = ""
# Hive-style prefix for partitioned writes, so that Spark reads many such folders as one partitioned table.
_PARTITIONED_PATH_PREFIX = "data/write="
# Minimum number of small folders needed to trigger compaction.
_COMPACTION_THRESHOLD = 8


class TableLayout(NamedTuple):
    """Physical layout for a table's writes: partition columns (as SQL expressions) and sort order within them."""

    folders: Mapping[str, str] = {}
    order: Sequence[str] = ()


class Merge(NamedTuple):
    """Merge-on-read rules for a table's increments: merge keys, an SQL aggregate per column and a result filter."""

    keys: Sequence[str]
    columns: Mapping[str, str]
    where: str = "true"

    def combine(self, increments: DataFrame) -> DataFrame:
        aggregates = (F.expr(expr).alias(name) for name, expr in self.columns.items())
        return align_to_schema(
            increments.groupBy(*self.keys).agg(*aggregates), increments.schema
        )

    def current(self, increments: DataFrame) -> DataFrame:
        return self.combine(increments).filter(self.where)


class TableStore:
    """Manage the tables at one location, which defaults to a new temporary folder in shared storage.

    A large table can be split into named partitions, such as months, that are read and overwritten individually.
    A table may also have a ``TableLayout`` for its writes and a ``Merge`` for merging its increments on read.
    """

    def __init__(self, spark: SparkSession, location: Output = None):
        self.spark = spark
        self.folder = Folder(spark, resolve_output_folder(spark, location))
        self._lock = threading.Lock()
        manifest_files = [
            name for name in self.folder.names(_MANIFESTS_DIR) if name.endswith(".json")
        ]
        self._manifest = (
            json.loads(self.folder.read_text(f"{_MANIFESTS_DIR}/{manifest_files[-1]}"))
            if manifest_files
            else {"version": 0, "tables": {}, "progress": {}}
        )

    def __contains__(self, table: str) -> bool:
        return table in self._manifest["tables"]

    def tables(self) -> list[str]:
        return sorted(self._manifest["tables"])

    def progress(self, job: str) -> Any:
        """Return the job's last committed position, or None."""
        return self._manifest["progress"].get(job)

    def schema(self, table: str) -> StructType:
        return StructType.fromJson(self._manifest["tables"][table]["schema"])

    def layout(self, table: str) -> TableLayout:
        return TableLayout(*self._manifest["tables"].get(table, {}).get("layout", ()))

    def _merge(self, table: str) -> Merge | None:
        spec_fields = self._manifest["tables"][table].get("merge")
        return spec_fields and Merge(*spec_fields)

    def read(self, table: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot of the table or the given partitions. Later commits don't affect the result."""
        df = self.increments(table, partitions)
        merge_spec = self._merge(table)
        return merge_spec.current(df) if merge_spec else df

    def increments(
        self, table: str, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the unmerged rows, so that callers can filter by key before merging."""
        partition_by_folder = self._manifest["tables"][table]["folders"]
        folders = [
            folder
            for folder, partition in partition_by_folder.items()
            if partitions is None
            or partition == _UNPARTITIONED
            or partition in partitions
        ]
        return self.read_folders(folders, self.schema(table))

    def read_folders(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        paths = [f"{self.folder.path}/{folder}" for folder in folders]
        reader = self.spark.read.schema(schema)
        if folders and folders[0].startswith(_PARTITIONED_PATH_PREFIX):
            return (
                reader.option("basePath", f"{self.folder.path}/data")
                .parquet(*paths)
                .select(schema.names)
            )
        return reader.parquet(*paths)

    def ledger(self, source: Source | None = None) -> Ledger:
        """Return the current ledger, falling back to ``source`` for tables that are not in this store."""
        stored_tables = {
            table.name: self.read(table.name).select(table.columns)
            for table in model.EXTRACTS
            if table.name in self
        }
        entries = {
            name: json.dumps(self._manifest["tables"][name]["folders"])
            for name in stored_tables
        }
        versions = {
            name: hashlib.sha256(entry.encode()).hexdigest()
            for name, entry in entries.items()
        }
        return Ledger.of(self.spark, source).with_tables(stored_tables, versions)

    def compact(self, table: str, folders: Sequence[str] | None = None) -> None:
        """Compact some or all of a table's folders into one (per partition, if any), merging their increments."""
        partition_by_folder = self._manifest["tables"][table]["folders"]
        merge_spec = self._merge(table)
        folders = list(partition_by_folder if folders is None else folders)
        df = self.read_folders(folders, self.schema(table))
        partition = None
        if any(partition_by_folder[folder] != _UNPARTITIONED for folder in folders):
            df = df.withColumn(
                _PARTITION_COLUMN,
                regexp_extract(
                    "_metadata.file_path", f"/{_PARTITION_COLUMN}=([^/]+)/[^/]+$", 1
                ),
            )
            partition = col(_PARTITION_COLUMN)
            merge_spec = merge_spec and merge_spec._replace(
                keys=[*merge_spec.keys, _PARTITION_COLUMN]
            )
        df = merge_spec.combine(df) if merge_spec else df
        with self.change() as change:
            change.swap(
                table,
                folders,
                df.hint("rebalance") if partition is None else df,
                partition,
            )

    def fold_small_folders(self) -> None:
        """Run size-tiered compaction on every table partition that has enough small folders.

        The smallest folders are selected such that none is larger than the rest combined. A row is therefore
        rewritten only when its folder at least doubles in size, and the folder count grows logarithmically.
        """
        for table, entry in self._manifest["tables"].items():
            folders_to_compact = []
            get_partition = entry["folders"].get
            for _, group in itertools.groupby(
                sorted(entry["folders"], key=get_partition), get_partition
            ):
                if len(folders := list(group)) >= _COMPACTION_THRESHOLD:
                    sizes, folders = zip(
                        *sorted(
                            (self.folder.size(folder), folder) for folder in folders
                        )
                    )
                    eligible_counts = (
                        n
                        for n in range(_COMPACTION_THRESHOLD, len(sizes) + 1)
                        if 2 * sizes[n - 1] <= sum(sizes[:n])
                    )
                    folders_to_compact += folders[: max(eligible_counts, default=0)]
            if folders_to_compact:
                self.compact(table, folders_to_compact)

    def superseded_folders(self) -> list[str]:
        """List the folders that no table references. They are safe to delete while no job is running."""
        referenced = {
            folder.split("/")[1]
            for table in self._manifest["tables"].values()
            for folder in table["folders"]
        }
        return [
            f"{self.folder.path}/data/{name}"
            for name in self.folder.names("data")
            if name not in referenced
        ]

    @contextmanager
    def change(self) -> Iterator[Change]:
        """Stage writes and commit them atomically if the block and every write succeed.

        Scratch tables created in the block are deleted on exit, so they don't accumulate in a long-running stream.
        """
        with scratch_scope(self.spark), side_by_side() as submit:
            change = Change(self, submit)
            yield change
        with self._lock:
            manifest = copy.deepcopy(self._manifest)
            manifest["version"] += 1
            change.apply_to(manifest)
            self.folder.publish_text(
                f"{_MANIFESTS_DIR}/{manifest['version']:012d}.json",
                json.dumps(manifest),
            )
            self._manifest = manifest


class Change:
    """Staged writes that have not been committed yet.

    Writes run concurrently. Each returns a future of the written DataFrame, which later writes can use as input.
    """

    def __init__(self, store: TableStore, start: Callable[..., Future]):
        self.store = store
        self._start = start
        self._schemas: dict[str, StructType] = {}
        self._replaced: dict[str, Collection[str] | None] = {}
        self._swapped: set[str] = set()
        self._layouts: dict[str, TableLayout] = {}
        self._merges: dict[str, Merge] = {}
        self._written: list[tuple[str, dict[str, str]]] = []
        self._progress: dict[str, Any] = {}

    def record(self, job: str, position: Any) -> None:
        """Record a job's progress, to be committed with its data."""
        self._progress[job] = position

    def reserve_ids(self, ledger: Ledger, table: str, count: int) -> int:
        """Reserve a table's next ``count`` ids and return the id preceding the reserved range.

        The counter is committed with the data, so the table is scanned for its maximum id only once.
        """
        counter_key = f"{table}.id"
        last_id = self._progress.get(counter_key, self.store.progress(counter_key))
        if last_id is None:
            (last_id,) = ledger.table(table).selectExpr("coalesce(max(id), 0)").first()
        self.record(counter_key, last_id + count)
        return last_id

    def start_ids_after(self, table: str, max_id: int | None) -> None:
        """Initialize a table's id counter, if unset, from a known maximum id to avoid a scan."""
        counter_key = f"{table}.id"
        if self._progress.get(counter_key, self.store.progress(counter_key)) is None:
            self.record(counter_key, max_id or 0)

    def seed(self, ledger: Ledger, *tables: model.Table) -> None:
        """Copy the given tables from the ledger, skipping any that are already stored or staged."""
        for table in tables:
            if table.name not in self.store and table.name not in self._schemas:
                self.append(table.name, ledger.table(table.name))

    def arrange(self, table: str, layout: TableLayout) -> None:
        """Set the layout for all subsequent writes. The table must be new or about to be replaced."""
        self._layouts[table] = layout

    def _layout(self, table: str) -> TableLayout:
        return self._layouts.get(table, self.store.layout(table))

    def append(
        self, table: str, df: DataFrame, partition: Column | None = None
    ) -> Future[DataFrame]:
        """Append rows, matching columns by name and filling missing columns with null."""
        if partition_exprs := self._layout(table).folders:
            df = df.withColumns(
                {name: F.expr(expr) for name, expr in partition_exprs.items()}
            )
        if table not in self._schemas:
            self._schemas[table] = (
                self.store.schema(table) if table in self.store else df.schema
            )
        return self._start(self._write, table, df, partition)

    def increment(
        self,
        table: str,
        df: DataFrame,
        merge_spec: Merge,
        partition: Column | None = None,
    ) -> Future[DataFrame]:
        """Append rows that are merged by key on read, so that existing data is not rewritten."""
        self._merges[table] = merge_spec
        return self.append(table, df, partition)

    def swap(
        self,
        table: str,
        folders: Collection[str],
        df: DataFrame,
        partition: Column | None,
    ) -> Future[DataFrame]:
        """Replace the given folders of a table with ``df``."""
        self._swapped.update(folders)
        return self.append(table, df, partition)

    def replace(self, table: str, df: DataFrame) -> Future[DataFrame]:
        """Overwrite the whole table, including its schema."""
        partition_exprs = {
            name: F.expr(expr) for name, expr in self._layout(table).folders.items()
        }
        self._schemas[table] = (
            df.withColumns(partition_exprs) if partition_exprs else df
        ).schema
        return self.rewrite(table, df)

    def rewrite(
        self,
        table: str,
        df: DataFrame,
        partition: Column | None = None,
        partitions: Collection[str] | None = None,
    ) -> Future[DataFrame]:
        """Overwrite the given partitions (all by default), preserving the schema and any other partitions."""
        self._replaced[table] = partitions
        return self.append(table, df, partition)

    def replace_split(
        self, df: DataFrame, destination: Column, columns: Mapping[str, Sequence[str]]
    ) -> None:
        """Overwrite several tables in one pass, routing each row to the table named by ``destination``."""

        def write() -> None:
            for folder, table in self._write_parts(
                "split", df.withColumn(_PARTITION_COLUMN, destination)
            ).items():
                self._written.append((table, {folder: _UNPARTITIONED}))

        for table, names in columns.items():
            self._schemas[table], self._replaced[table] = (
                StructType([df.schema[name] for name in names]),
                None,
            )
            self.arrange(table, TableLayout())
        self._start(write)

    def apply_to(self, manifest: dict) -> None:
        """Update the manifest in place with the completed writes."""
        tables = manifest["tables"]
        for table, schema in self._schemas.items():
            replaced = self._replaced.get(table, ())
            previous_entry = (
                tables[table]
                if table in tables and replaced is not None
                else {"folders": {}}
            )
            retained_folders = (
                folder
                for folder, partition in previous_entry["folders"].items()
                if partition not in (replaced or ())
            )
            tables[table] = {
                "schema": schema.jsonValue(),
                "layout": self._layout(table),
                "merge": self._merges.get(table, previous_entry.get("merge")),
                "folders": {
                    folder: previous_entry["folders"][folder]
                    for folder in retained_folders
                    if folder not in self._swapped
                },
            }
        for table, folders in self._written:
            tables[table]["folders"].update(folders)
        manifest["progress"].update(self._progress)

    def _write(self, table: str, df: DataFrame, partition: Column | None) -> DataFrame:
        schema, (partition_exprs, sort_columns) = self._schemas[
            table
        ].toNullable(), self._layout(table)
        if partition is None:
            df = align_to_schema(df, schema)
            if sort_columns:
                # Range partitioning gives evenly sized, sorted files: a skewed key spans several adjacent files.
                df = df.repartitionByRange(
                    *partition_exprs, *sort_columns
                ).sortWithinPartitions(*partition_exprs, *sort_columns)
            folders = {
                self._write_folder(
                    f"{_PARTITIONED_PATH_PREFIX if partition_exprs else 'data/'}{table}",
                    df,
                    [*partition_exprs],
                ): _UNPARTITIONED
            }
        else:
            # Rebalancing limits the files per partition while still spreading a large partition over many tasks.
            df = df.withColumn(_PARTITION_COLUMN, partition)
            df = align_to_schema(
                df, StructType([*schema, df.schema[_PARTITION_COLUMN]])
            ).hint("rebalance", _PARTITION_COLUMN)
            folders = self._write_parts(
                table, df.sortWithinPartitions(_PARTITION_COLUMN, *sort_columns)
            )
        self._written.append((table, folders))
        return self.store.read_folders(list(folders), schema)

    def _write_parts(self, label: str, df: DataFrame) -> dict[str, str]:
        folder = self._write_folder(f"data/{label}", df, [_PARTITION_COLUMN])
        prefix = f"{_PARTITION_COLUMN}="
        names = self.store.folder.names(folder)
        return {
            f"{folder}/{name}": name.removeprefix(prefix)
            for name in names
            if name.startswith(prefix)
        }

    def _write_folder(
        self, start: str, df: DataFrame, partition_by: Sequence[str]
    ) -> str:
        folder = f"{start}-{uuid4().hex}"
        df.write.parquet(
            f"{self.store.folder.path}/{folder}", partitionBy=partition_by or None
        )
        return folder
