"""Publish a shop's tables to the Spark catalog, where each commit becomes visible to all sessions atomically.

Each table is a partitioned external table with one partition per stored folder, plus a view of the partitions in the
current *edition* (catalog version). The edition number is stored in a single-row view. A commit first adds and expires
partitions for the next edition, which is invisible to readers, and then alters that view. Spark resolves a view once
per query, so a query sees all its tables either before or after the commit, and an interrupted commit has no visible
effect.
"""

from collections.abc import Mapping
from hashlib import sha256
from typing import TYPE_CHECKING

from pyspark.sql import SparkSession

from stallbook.sources.files import SharedPath
from stallbook.sources.normalized import parts_of
from stallbook.sources.schemas import DATABASE_TABLES, SHOP_LEDGERS, to_ddl

if TYPE_CHECKING:
    from stallbook.sources.store import Snapshot, StoredTable

# Marker for a store whose tables are published to the catalog.
PUBLISHED = "published"
# Stored tables exposed to analysts; all others are internal job state.
PUBLIC_TABLES = frozenset(
    {
        *DATABASE_TABLES,
        *SHOP_LEDGERS,
        "product_avg_ratings",
        "top_products_per_seller",
    }.union(*map(parts_of, DATABASE_TABLES))
)
# Number of editions to retain expired partitions for, so queries planned earlier can still read them.
KEPT_EDITIONS = 100

_MAX_VERSION = 2**62


def get_database_name(spark: SparkSession, root: str) -> str:
    """Return the name of the database that holds a store's tables."""
    return f"stallbook_{_short_hash(SharedPath(spark, root).uri())}"


def publish_snapshot(
    snapshot: "Snapshot", published_tables: Mapping[str, "StoredTable"] | None = None
) -> str:
    """Publish the snapshot's public tables as the next edition and return the database name.

    ``published_tables`` are known to be in the catalog already and are skipped if unchanged.
    """
    spark, database, published_tables = (
        snapshot.spark,
        get_database_name(snapshot.spark, snapshot.root),
        published_tables or {},
    )
    public_tables = {
        name: metadata
        for name, metadata in snapshot.tables.items()
        if name in PUBLIC_TABLES
    }
    changed_tables = [
        name
        for name, metadata in public_tables.items()
        if metadata != published_tables.get(name)
    ]
    if not changed_tables:
        return database
    tables_to_define = [
        name
        for name in changed_tables
        if name not in published_tables
        or _get_table_signature(published_tables[name])
        != _get_table_signature(public_tables[name])
    ]
    spark.sql(f"create database if not exists {database}")
    spark.sql(
        f"create view if not exists {database}.edition as select 0L as number, array('') as copied"
    )
    edition = spark.table(f"{database}.edition").first().number + 1

    for name in tables_to_define:
        _create_table(snapshot, name, f"{database}.{name}_folders")
    for name in changed_tables:
        _set_partitions(
            spark,
            f"{database}.{name}_folders",
            snapshot.root,
            list(public_tables[name].folders),
            edition,
        )
    copied_tables_sql = ", ".join(
        [
            "''",
            *(
                f"'{name}'"
                for name, metadata in public_tables.items()
                if not metadata.origin
            ),
        ]
    )
    spark.sql(
        f"alter view {database}.edition as select {edition}L as number, array({copied_tables_sql}) as copied"
    )
    for name in tables_to_define:
        create_or_alter_view(
            spark,
            f"{database}.{name}",
            _build_current_rows_sql(database, name, public_tables[name]),
        )
    return database


def create_or_alter_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or alter a view. Unlike ``create or replace``, this never leaves the view temporarily missing."""
    command = (
        "alter view" if spark.catalog.tableExists(name) else "create view if not exists"
    )
    spark.sql(f"{command} {name} as {query}")


def location(spark: SparkSession, path: str) -> str:
    """Build the SQL ``location`` clause for a path."""
    return "location '{}'".format(
        SharedPath(spark, path).uri().replace("\\", "\\\\").replace("'", "\\'")
    )


def _create_table(snapshot: "Snapshot", name: str, table: str) -> None:
    spark = snapshot.spark
    columns = snapshot.tables[name].columns
    spark.sql(f"""
        create table if not exists {table} ({to_ddl(columns)}) using parquet
        partitioned by (until bigint, since bigint, folder string) {location(spark, f"{snapshot.root}/{name}")}
        """)
    existing_columns = spark.table(table).columns
    if new_columns := {
        column: dtype
        for column, dtype in columns.items()
        if column not in existing_columns
    }:
        spark.sql(f"alter table {table} add columns ({to_ddl(new_columns)})")


def _set_partitions(
    spark: SparkSession, table: str, root: str, folders: list[str], edition: int
) -> None:
    """Set the active partitions to ``folders`` as of ``edition``. The table is external, so no files are modified."""

    def format_spec(until: int | str, since: int | str, folder: str) -> str:
        return f"partition (until = {until}, since = {since}, folder = '{folder}')"

    paths_to_add = {_short_hash(folder): f"{root}/{folder}" for folder in folders}
    for (partition,) in spark.sql(f"show partitions {table}").collect():
        until, since, folder = (part.partition("=")[2] for part in partition.split("/"))
        if int(until) == _MAX_VERSION and not paths_to_add.pop(folder, None):
            spark.sql(
                f"alter table {table} {format_spec(until, since, folder)} rename to {format_spec(edition, since, folder)}"
            )
        elif int(until) <= edition - KEPT_EDITIONS:
            spark.sql(f"alter table {table} drop {format_spec(until, since, folder)}")
    if paths_to_add:
        partition_clauses = (
            f"{format_spec(_MAX_VERSION, edition, folder_hash)} {location(spark, path)}"
            for folder_hash, path in paths_to_add.items()
        )
        spark.sql(f"alter table {table} add {' '.join(partition_clauses)}")


def _build_current_rows_sql(database: str, name: str, metadata: "StoredTable") -> str:
    columns = ", ".join(
        f"cast(`{column}` as {dtype}) as `{column}`"
        for column, dtype in metadata.columns.items()
    )
    edition_sql, copied_tables_sql = (
        f"(select {column} from {database}.edition)" for column in ("number", "copied")
    )
    store_sql = f"select {columns} from {database}.{name}_folders where since <= {edition_sql} and until > {edition_sql}"
    if not metadata.origin:
        return store_sql
    # The export file cannot be a partition, so read it directly until an update copies its rows into the store.
    export_sql = f"select {columns} from parquet.`{metadata.origin.replace('`', '``')}`"
    return f"{store_sql} union all {export_sql} where not array_contains({copied_tables_sql}, '{name}')"


def _get_table_signature(metadata: "StoredTable") -> tuple:
    return metadata.columns, metadata.origin


def _short_hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()[:16]
