"""A Parquet table store with atomic multi-table commits.

A table is the union of its data folders. Spark writes each change to new folders, so data is never overwritten.
A commit then adds a versioned JSON manifest listing every table's folders, and readers use the latest
version. A job that stops before writing the manifest leaves the tables unchanged.
"""

import json
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial, reduce
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, explode, lit

from stallbook.session import run_concurrently
from stallbook.sources import partitions
from stallbook.sources.catalog import PUBLISHED, publish_snapshot
from stallbook.sources.changes import Change, Declare, Delete, Replace, Update, Upsert
from stallbook.sources.files import ManagedFolder, SharedPath
from stallbook.sources.schemas import (
    PARTITION_KEYS,
    Columns,
    conform_to_schema,
    to_ddl,
    empty_table,
)
from stallbook.sources.scratch import materialize, scratch_path, write_parquet

# An update's rows are broadcast if their estimated size is within this threshold.
BROADCAST_BYTES = 16 << 20


@dataclass(frozen=True)
class StoredTable:
    """Table metadata. Data lives in ``origin`` and in ``folders``, which maps store folders to sizes in bytes."""

    columns: Columns
    partitioning: str | None = None
    origin: str | None = None
    folders: dict[str, int] = field(default_factory=dict)
    properties: dict = field(default_factory=dict)

    def within(self, partition_filter: Callable[[str], bool]) -> "StoredTable":
        """Return a copy with the partitions that fail ``partition_filter`` pruned."""
        partition_names = {
            folder: partitions.partition_in(folder) for folder in self.folders
        }
        return self.without(
            folder
            for folder, name in partition_names.items()
            if name and not partition_filter(name)
        )

    def without(self, folders: Iterable[str]) -> "StoredTable":
        """Return a copy that excludes the given folders."""
        excluded = set(folders)
        return replace(
            self,
            folders={
                folder: size
                for folder, size in self.folders.items()
                if folder not in excluded
            },
        )


Tables = dict[str, StoredTable]


class ConcurrentCommit(RuntimeError):
    """Raised when another writer committed first, so the changes are based on a stale snapshot. Rerun the job."""


class Snapshot:
    """A point-in-time view of a store's tables."""

    def __init__(self, spark: SparkSession, root: str, tables: Tables):
        self.spark = spark
        self.root = root
        self.tables = tables

    def __contains__(self, table: str) -> bool:
        return table in self.tables

    def read(
        self,
        table: str,
        partition_filter: Callable[[str], bool] = lambda partition: True,
    ) -> DataFrame:
        """Read the table, pruning partitions with ``partition_filter``. Later commits do not affect the result."""
        return self._scan(self.tables[table].within(partition_filter))

    def is_stamped(self, table: str, properties: dict) -> bool:
        """Return whether the table was last replaced with these properties and has not changed since."""
        return table in self and self.tables[table].properties == properties

    def paths(self, table: str) -> list[str]:
        """Return the table's data paths."""
        return self._paths(self.tables[table])

    def row_counts(self, tables: Iterable[str]) -> DataFrame:
        """Return ``table_name`` and ``row_count`` for each table, counted from storage."""
        return count_rows(self.spark, {table: self.read(table) for table in tables})

    def _paths(self, metadata: StoredTable) -> list[str]:
        store_paths = [f"{self.root}/{folder}" for folder in metadata.folders]
        return [metadata.origin, *store_paths] if metadata.origin else store_paths

    def _scan(self, metadata: StoredTable) -> DataFrame:
        if paths := self._paths(metadata):
            return self.spark.read.schema(to_ddl(metadata.columns)).parquet(*paths)
        return empty_table(self.spark, metadata.columns)


class Store(Snapshot):
    """The latest snapshot of a store, with methods to commit changes. Use one writer at a time.

    Without ``root``, the store is created in scratch space, which is useful for dry runs.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        super().__init__(spark, str(root or scratch_path(spark)), {})
        self.version = self._latest_version() if root else 0
        self.tables, self.marks = self._load(self.version)
        self._lock = Lock()
        self._exposed: Tables = {}

    def at(self, version: int) -> Snapshot:
        """Return a snapshot of the tables as of the given version."""
        return Snapshot(self.spark, self.root, self._load(version)[0])

    def commit(
        self, changes: Sequence[Change], marks: dict[str, int] | None = None
    ) -> None:
        """Atomically commit the changes together with the job's progress markers, ``marks``."""
        self.stage(changes).publish(marks)

    def stage(self, changes: Sequence[Change]) -> "Draft":
        """Write changes without committing them, deleting the staged files on failure."""
        draft = Draft(self)
        try:
            draft.write(changes)
        except Exception:
            draft.discard()
            raise
        return draft

    def _record(
        self, base_tables: Tables, changed_tables: Tables, marks: dict[str, int]
    ) -> None:
        with self._lock:
            if any(
                self.tables.get(name) != base_tables.get(name)
                for name in changed_tables
            ):
                raise ConcurrentCommit(self.root)
            tables, marks = self.tables | changed_tables, self.marks | marks
            manifest = {
                "tables": {name: asdict(table) for name, table in tables.items()},
                "marks": marks,
            }
            try:
                self._commit_file(self.version + 1).create_text(
                    json.dumps(manifest, indent=1)
                )
            except FileExistsError as exc:
                raise ConcurrentCommit(self.root) from exc
            self.tables, self.marks, self.version = tables, marks, self.version + 1

    def _update_catalog(self) -> None:
        with self._lock:
            if PUBLISHED in self.marks:
                publish_snapshot(self, self._exposed)
                self._exposed = self.tables

    def _load(self, version: int) -> tuple[Tables, dict[str, int]]:
        manifest = (
            json.loads(self._commit_file(version).read_text())
            if version
            else {"tables": {}, "marks": {}}
        )
        return {
            name: StoredTable(**table) for name, table in manifest["tables"].items()
        }, manifest["marks"]

    def _latest_version(self) -> int:
        # Versions are contiguous, so an exponential search finds the latest without listing every commit.
        version, step = 0, 1
        while step:
            if self._commit_file(version + step).exists():
                version, step = version + step, step * 2
            else:
                step //= 2
        return version

    def _commit_file(self, version: int) -> SharedPath:
        return SharedPath(self.spark, f"{self.root}/_commits/{version:010d}.json")


class Draft(Snapshot):
    """A snapshot with staged changes applied, which can be read for validation and then committed or rolled back."""

    def __init__(self, store: Store):
        super().__init__(store.spark, store.root, dict(store.tables))
        self.written: list[ManagedFolder] = []
        self._store, self._base = store, store.tables
        self._changed: Tables = {}
        self._is_published = False

    def write(self, changes: Sequence[Change]) -> None:
        """Stage the changes with one write per table, running the writes concurrently."""
        tables = list(dict.fromkeys(change.table for change in changes))
        writes = [
            partial(self._write, table, [c for c in changes if c.table == table])
            for table in tables
        ]
        self._changed |= dict(zip(tables, run_concurrently(self.spark, writes)))
        self.tables |= self._changed

    def publish(self, marks: dict[str, int] | None = None) -> None:
        """Atomically commit all staged changes."""
        try:
            self._store._record(self._base, self._changed, marks or {})
        except ConcurrentCommit:
            self.discard()
            raise
        self._is_published = True
        self._store._update_catalog()

    def discard(self) -> None:
        """Roll back by deleting the folders this draft wrote. Does nothing once the draft is committed."""
        while self.written and not self._is_published:
            self.written.pop().remove()

    def _write(self, table: str, changes: list[Change]) -> StoredTable:
        metadata, pending = self.tables.get(table), []
        for change in changes:
            if isinstance(change, Update):
                metadata, pending, needs_shuffle = self._updated(
                    change, metadata, pending
                )
            else:
                (metadata, pending), needs_shuffle = (
                    self._after(change, metadata, pending),
                    True,
                )
        if not pending:
            return metadata
        if to_compact := partitions.find_folders_to_compact(metadata.folders):
            pending.append(
                self._scan(
                    StoredTable(metadata.columns, folders=dict.fromkeys(to_compact))
                )
            )
            needs_shuffle = True
        df = reduce(DataFrame.unionByName, pending)
        folder = ManagedFolder(self.spark, f"{self.root}/{table}")
        self.written.append(folder)
        if isinstance(changes[-1], Replace) or not metadata.partitioning:
            getattr(changes[-1], "write", write_parquet)(
                df.hint("rebalance") if to_compact else df, folder.path
            )
            sizes = {f"{table}/{folder.name}": folder.size()}
        else:
            partitions.write_partitions(
                df,
                folder.path,
                metadata.partitioning,
                PARTITION_KEYS[table],
                needs_shuffle,
            )
            sizes = {
                f"{table}/{folder.name}/{name}": size
                for name, size in folder.sub_folder_sizes().items()
            }
        return replace(metadata, folders=metadata.without(to_compact).folders | sizes)

    def _after(
        self, change: Change, metadata: StoredTable | None, pending: list
    ) -> tuple[StoredTable, list[DataFrame]]:
        """Apply one change and return the metadata of the retained data and the DataFrames still to be written."""
        if metadata is None or isinstance(change, Declare | Replace):
            columns = (
                change.columns
                if isinstance(change, Declare)
                else dict(change.rows.dtypes)
            )
            metadata = StoredTable(
                columns,
                partitions.get_partition_expr(self.spark, change.table, columns),
            )
            pending = []
        if isinstance(change, Declare):
            return replace(metadata, origin=change.origin), []
        metadata = replace(metadata, properties=getattr(change, "properties", {}))
        if isinstance(change, Delete):
            return self._without_keys(materialize(change.keys), metadata, pending)
        df = conform_to_schema(change.rows, metadata.columns)
        if isinstance(change, Upsert) and (pending or self._paths(metadata)):
            df = materialize(df)
            metadata, pending = self._without_keys(
                df.select(*change.key), metadata, pending
            )
        return metadata, [*pending, df]

    def _without_keys(
        self, keys: DataFrame, metadata: StoredTable, pending: list
    ) -> tuple[StoredTable, list[DataFrame]]:
        if not (
            affected_partitions := partitions.collect_partitions(
                keys, metadata.partitioning
            )
        ):
            return metadata, pending
        to_rewrite = metadata.within(affected_partitions.__contains__)
        retained_df = reduce(
            DataFrame.unionByName, pending, self._scan(to_rewrite)
        ).join(keys, keys.columns, "left_anti")
        return replace(metadata.without(to_rewrite.folders), origin=None), [
            retained_df.select(*metadata.columns)
        ]

    def _updated(
        self, update: Update, metadata: StoredTable, pending: list
    ) -> tuple[StoredTable, list[DataFrame], bool]:
        """Like ``_after``, but also return whether a shuffle is needed. Broadcasting a small update can avoid one."""
        updates_df = materialize(update.rows)
        if not (
            partition_bytes := partitions.estimate_partition_bytes(
                updates_df, metadata.partitioning
            )
        ):
            return metadata, pending, True
        to_rewrite = metadata.within(partition_bytes.__contains__)
        can_broadcast = sum(partition_bytes.values()) <= BROADCAST_BYTES
        update = replace(
            update, rows=broadcast(updates_df) if can_broadcast else updates_df
        )
        df = update.applied_to(
            reduce(DataFrame.unionByName, pending, self._scan(to_rewrite))
        )
        can_skip_shuffle = (
            can_broadcast and not pending and self._is_gathered(to_rewrite)
        )
        return (
            replace(metadata.without(to_rewrite.folders), origin=None, properties={}),
            [df],
            not can_skip_shuffle,
        )

    def _is_gathered(self, metadata: StoredTable) -> bool:
        """Return whether the files can be rewritten without a shuffle and not leave many small files in a partition."""
        if metadata.origin:
            return (
                not metadata.folders
                and SharedPath(self.spark, metadata.origin).size()
                < partitions.SMALL_FOLDER_BYTES
            )
        return len(set(map(partitions.partition_in, metadata.folders)) - {None}) == len(
            metadata.folders
        )


def count_rows(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for each table, including empty ones, in a single aggregation."""
    table_name_col = explode(lit(list(tables))).alias("table_name")
    zero_counts_df = spark.range(1, numPartitions=1).select(
        table_name_col, lit(0).alias("n")
    )
    tagged_dfs = (df.select(lit(name), lit(1)) for name, df in tables.items())
    return (
        reduce(DataFrame.union, tagged_dfs, zero_counts_df)
        .groupBy("table_name")
        .agg(F.sum("n").alias("row_count"))
    )
