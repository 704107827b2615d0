"""Incremental reads of a table's new files, and key lookups that avoid a full table scan."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from stallbook.sources.changes import Append, Change, Declare, Replace
from stallbook.sources.files import SharedPath
from stallbook.sources.schemas import (
    LEDGER_SCHEMAS,
    LOOKUP_COPIES,
    to_ddl,
    empty_table,
    get_stored_columns,
)
from stallbook.sources.shop import Shop


@dataclass(frozen=True)
class Increment:
    """The ``rows`` from files that a consumer has not processed yet. Committing ``progress`` marks them as processed.

    ``only_adds`` is false if a previously processed file was deleted or modified, so rows may be delivered again.
    """

    rows: DataFrame
    progress: list[Change]
    only_adds: bool


def read_increment(shop: Shop, table: str, consumer: str) -> Increment:
    """Read files added or modified since ``consumer`` last committed. DataFrame inputs are always read in full."""
    if table in shop.frames and not shop.has_changed(table):
        return Increment(shop[table], [], only_adds=False)
    spark = shop.spark
    columns = get_stored_columns(table)
    checkpoint_table = f"{consumer}_files"
    paths = shop.store.paths(table) if shop.has_changed(table) else [shop.path(table)]
    # Spark lists large folders in parallel and reads these metadata columns without opening the files.
    listing_df = spark.read.load(paths, "binaryFile", recursiveFileLookup=True).drop(
        "content"
    )
    files_df = listing_df.selectExpr(
        "path", "length", "unix_micros(modificationTime) as modified"
    )
    current_files = set(files_df.collect())
    processed_files = set(
        shop.store.read(checkpoint_table).collect()
        if shop.has_changed(checkpoint_table)
        else []
    )
    if current_files == processed_files:
        return Increment(empty_table(spark, columns), [], only_adds=True)
    new_paths = sorted(file.path for file in current_files - processed_files)
    # An exported table may encode partition columns in its folder paths.
    read_options = (
        {}
        if shop.has_changed(table) or SharedPath(spark, paths[0]).is_file()
        else {"basePath": paths[0]}
    )
    increment_df = (
        spark.read.load(new_paths, "parquet", to_ddl(columns), **read_options)
        if new_paths
        else empty_table(spark, columns)
    )
    return Increment(
        increment_df,
        [Replace(checkpoint_table, files_df)],
        only_adds=processed_files <= current_files,
    )


def read_lookup_partitions(shop: Shop, lookup_table: str, keys: DataFrame) -> DataFrame:
    """Read the partitions that may contain ``keys`` from a lookup table, a projection partitioned by those keys.

    The lookup table is refreshed first: incrementally from new source files, or in full if old ones have changed.
    """
    source_table = LOOKUP_COPIES[lookup_table]
    if source_table in shop.frames:
        return shop[source_table]
    increment = read_increment(shop, source_table, lookup_table)
    if increment.progress:
        reset_changes = (
            []
            if increment.only_adds
            else [Declare(lookup_table, LEDGER_SCHEMAS[lookup_table])]
        )
        shop.commit(
            [*reset_changes, Append(lookup_table, increment.rows), *increment.progress]
        )
    return shop.near(lookup_table, keys)
