"""Access to the marketplace's tables: a base export overlaid with the changes that jobs have committed."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from hashlib import sha256
from math import inf
from os import PathLike
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from stallbook.session import run_concurrently, force_skew_join_optimization
from stallbook.sources import schemas
from stallbook.sources.changes import Change, Declare, Replace
from stallbook.sources.files import SharedPath
from stallbook.sources.normalized import denormalize, parts_of
from stallbook.sources.partitions import partition_in, collect_partitions, range_start
from stallbook.sources.store import Draft, Store


@dataclass(frozen=True)
class Shop:
    """Resolves table names to DataFrames and commits changes to the tables.

    A table is read from the store if a job has changed it, otherwise from ``frames``, falling back to
    ``<folder>/<name>.parquet``. Ledgers that no job has written yet are empty. A normalized store
    is denormalized on read to match the export schema.
    """

    spark: SparkSession
    folder: str | None = None
    frames: Mapping[str, DataFrame] = field(default_factory=dict)
    store: Store | None = None
    locations: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def open(
        cls, spark: SparkSession, source: "Source", state: str | None = None
    ) -> "Shop":
        """Open an export for reading, including any changes committed to the store at ``state``."""
        force_skew_join_optimization(spark)
        shop = (
            source
            if isinstance(source, Shop)
            else cls(spark, str(source), locations=_get_table_locations(spark, source))
        )
        if state is None:
            return shop
        store = Store(spark, state)
        if not store.version:
            raise FileNotFoundError(f"no job has written to {state}")
        return replace(shop, store=store)

    @classmethod
    def for_update(
        cls, spark: SparkSession, source: "Source", output: str | None
    ) -> "Shop":
        """Open a shop for a job that writes its changes to ``output``.

        If ``output`` is None, changes go to the shop's existing store, or to scratch space if it has none.
        """
        shop = cls.open(spark, source)
        if shop.store is None:
            return replace(shop, store=Store(spark, output))
        if output is not None and str(output) != shop.store.root:
            raise ValueError(
                f"this job changes the state that it reads, {shop.store.root}, not {output}"
            )
        return shop

    def with_tables(self, **frames: DataFrame) -> "Shop":
        """Return a copy of the shop in which the given DataFrames override the export's files."""
        return replace(self, frames={**self.frames, **frames})

    def __getitem__(self, table: str) -> DataFrame:
        return self._read(table, lambda partition: True)

    def near(self, table: str, keys: DataFrame) -> DataFrame:
        """Read the table, pruning stored partitions that match no row of ``keys`` before file listing."""
        if not self._has_partitions(table):
            return self[table]
        return self._read(
            table,
            collect_partitions(
                keys, self.store.tables[table].partitioning
            ).__contains__,
        )

    def onward(self, table: str, keys: DataFrame) -> DataFrame:
        """Read a table range-partitioned by a single id, pruning stored partitions below the minimum of ``keys``."""
        if not self._has_partitions(table):
            return self[table]
        min_start = min(
            map(
                range_start,
                collect_partitions(keys, self.store.tables[table].partitioning),
            ),
            default=inf,
        )
        return self._read(table, lambda partition: range_start(partition) >= min_start)

    @property
    def is_normalized(self) -> bool:
        """Whether the store contains the normalized tables written by ``load_marketplace``."""
        return self.has_changed("brands")

    def has_changed(self, table: str) -> bool:
        """Return whether a job has written the table to the store."""
        return self.store is not None and table in self.store

    def exported(self, table: str) -> DataFrame:
        """Return the original input table, without any changes made by jobs."""
        if table in self.frames:
            return self.frames[table]
        if table in schemas.LEDGER_SCHEMAS:
            return schemas.empty_table(self.spark, schemas.LEDGER_SCHEMAS[table])
        return self.spark.read.schema(
            schemas.to_ddl(schemas.EXPORT_SCHEMAS[table])
        ).parquet(self.path(table))

    def path(self, table: str) -> str:
        """Return the path to an exported table's Parquet file or folder."""
        if self.folder is None:
            raise KeyError(f"this shop has no export folder to read {table} from")
        export_name = schemas.EXPORT_NAMES.get(table, table)
        return self.locations.get(export_name, f"{self.folder}/{export_name}.parquet")

    def check_schemas(self, tables: Iterable[str]) -> None:
        """Raise if a column is missing or has the wrong type; a plain scan would read a missing column as null."""
        run_concurrently(
            self.spark, [partial(self._check_schema, table) for table in tables]
        )

    def fingerprint(self, tables: Iterable[str]) -> str:
        """Return a hash that matches across runs only if the tables are unchanged, so a job can safely resume."""
        return sha256(" ".join(map(self._fingerprint, tables)).encode()).hexdigest()

    def commit(
        self, changes: Sequence[Change], marks: dict[str, int] | None = None
    ) -> None:
        """Atomically commit the changes together with the job's progress markers, ``marks``."""
        self.stage(changes).publish(marks)

    def stage(self, changes: Sequence[Change]) -> Draft:
        """Write changes without committing them.

        Appending to an exported table does not copy it: the store references the export's files.
        The first update copies it into partitions, and later updates rewrite only the affected partitions.
        """
        replaced_tables = {
            change.table for change in changes if isinstance(change, Replace)
        }
        changed_tables = {change.table for change in changes}
        return self.store.stage(
            [*self.starting_points(changed_tables - replaced_tables), *changes]
        )

    def starting_points(self, tables: Iterable[str]) -> list[Change]:
        """Return changes that initialize any of the given exported tables and ledgers missing from the store."""
        known = schemas.EXPORT_SCHEMAS.keys() | schemas.LEDGER_SCHEMAS.keys()
        return [
            self._starting_point(table)
            for table in sorted(tables)
            if table in known and table not in self.store
        ]

    def _read(self, table: str, partition_filter: Callable[[str], bool]) -> DataFrame:
        def read_stored(name: str) -> DataFrame:
            return (
                self.store.read(name, partition_filter)
                if name == table
                else self.store.read(name)
            )

        if self.is_normalized and table in schemas.DATABASE_TABLES:
            return denormalize(table, read_stored)
        return read_stored(table) if self.has_changed(table) else self.exported(table)

    def _has_partitions(self, table: str) -> bool:
        return (
            self.has_changed(table)
            and len(set(map(partition_in, self.store.tables[table].folders))) > 1
        )

    def _starting_point(self, table: str) -> Change:
        columns = schemas.get_stored_columns(table)
        if table in self.frames:
            return Replace(
                table, schemas.conform_to_schema(self.frames[table], columns)
            )
        if table in schemas.LEDGER_SCHEMAS:
            return Declare(table, columns)
        return Declare(table, columns, SharedPath(self.spark, self.path(table)).uri())

    def _check_schema(self, table: str) -> None:
        df = (
            self.frames[table]
            if table in self.frames
            else self.spark.read.parquet(self.path(table))
        )
        schemas.validate_schema(table, dict(df.dtypes))

    def _fingerprint(self, table: str) -> str:
        if self.is_normalized and table in schemas.DATABASE_TABLES:
            return repr([self.store.tables[part] for part in parts_of(table)])
        if self.has_changed(table):
            return repr(self.store.tables[table])
        if table in self.frames:
            return uuid4().hex
        return SharedPath(self.spark, self.path(table)).fingerprint()


Source = str | PathLike | Shop


def _get_table_locations(spark: SparkSession, folder: str | PathLike) -> dict[str, str]:
    """Return each table's path if ``folder`` is an export committed by ``export_marketplace``."""
    store = Store(spark, str(folder))
    return {
        name: store.paths(name)[0]
        for name, table in store.tables.items()
        if table.properties.get("exported")
    }
