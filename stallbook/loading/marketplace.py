"""Bulk-load the full export into normalised tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from stallbook.loading.normalize import QUARANTINE, get_primary_key, normalize_tables
from stallbook.operators.joins import unseen
from stallbook.session import run_concurrently
from stallbook.sources.changes import Append, Replace
from stallbook.sources.schemas import DATABASE_TABLES
from stallbook.sources.scratch import write_compact
from stallbook.sources.shop import Shop, Source
from stallbook.sources.store import Store

WRITE_MODES = ("replace", "append")


def load_marketplace(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    mode: str = "replace",
) -> DataFrame:
    """Load the export into 21 typed tables and return the loaded and rejected row counts for each.

    ``replace`` overwrites each table; ``append`` inserts only rows with a new primary key. Orders with an
    unknown status are quarantined. Each table is committed independently, so rerunning an interrupted
    load writes only what is missing.
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"mode must be one of {WRITE_MODES}, not {mode!r}")
    shop = Shop.open(spark, source)
    store = Store(spark, output)
    shop.check_schemas(DATABASE_TABLES)
    properties = {"input": shop.fingerprint(DATABASE_TABLES)}

    def load_table(table: str, df: DataFrame) -> None:
        if mode == "append":
            store.commit([append_new_rows(store, table, df, get_primary_key(table))])
        elif not store.is_stamped(table, properties):
            store.commit([Replace(table, df, properties, write_compact)])

    tables = normalize_tables(shop)
    run_concurrently(
        spark, [partial(load_table, table, df) for table, df in tables.items()]
    )

    is_quarantine = f"table_name = '{QUARANTINE}'"
    return (
        store.row_counts(tables)
        .groupBy(expr(f"if({is_quarantine}, 'orders', table_name) as table_name"))
        .agg(
            expr(f"sum(if({is_quarantine}, 0, row_count)) as rows_loaded"),
            expr(f"sum(if({is_quarantine}, row_count, 0)) as rows_rejected"),
        )
    )


def append_new_rows(
    store: Store, table: str, df: DataFrame, key_columns: list[str]
) -> Append:
    """Return an ``Append`` of the rows whose key is not already in the stored table."""
    return Append(
        table, unseen(df, store.read(table), key_columns) if table in store else df
    )
