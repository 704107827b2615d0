"""Publish the shop's tables, summary tables and dashboard views so analysts can query them by name in SQL.

They are registered in the Spark catalog, so they persist across sessions, and across applications if the catalog is
backed by a metastore. The SQL view definitions are in the ``views`` directory.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from stallbook.defaults import AS_OF
from stallbook.lifecycle.placement import place_orders
from stallbook.operators.joins import union_by_name
from stallbook.reports.dashboard import product_ratings, top_products
from stallbook.sources.catalog import PUBLISHED, create_or_alter_view, publish_snapshot
from stallbook.sources.changes import Declare, Replace
from stallbook.sources.normalized import build_denormalized_sql, parts_of
from stallbook.sources.schemas import (
    DATABASE_TABLES,
    SHOP_LEDGERS,
    conform_to_schema,
    get_stored_columns,
)
from stallbook.sources.scratch import materialize, write_compact
from stallbook.sources.shop import Shop, Source
from stallbook.sources.store import Store, count_rows

DASHBOARD_TABLES = (
    "users",
    "products",
    "inventory",
    "orders",
    "order_items",
    "payments",
    "returns",
    "cart_items",
)
SUMMARIES = {
    "product_avg_ratings": product_ratings,
    "top_products_per_seller": top_products,
}

# Maps each published object to the column that is summed as a quick check for changes.
CONTROL_TOTALS = {
    "product_avg_ratings": "total_ratings",
    "top_products_per_seller": None,
    "seller_dashboard_view": "total_revenue",
    "monthly_revenue_view": "monthly_revenue",
    "low_stock_view": "units_below_threshold",
    "customer_order_history_view": "total_amount",
    "abandoned_cart_view": "total_cart_value",
}
VIEWS = tuple(name for name in CONTROL_TOTALS if name not in SUMMARIES)

_BASELINE_TOTALS_TABLE = "dashboard_totals"
_EXPORTED_REFUNDS_SQL = """
    select id as return_id, refund.amount from {returns} lateral view explode(array_compact(refunds)) as refund
    union all"""


def publish_tables(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    database: str = "shop",
) -> DataFrame:
    """Publish the shop's tables and ledgers to all sessions, e.g. as ``shop.orders``, and return their row counts.

    Counts are read through the catalog. The published tables reflect every later commit to ``output``, and each
    commit becomes visible to a query atomically across tables.
    """
    shop = Shop.for_update(spark, source, output)
    table_names = register_tables(shop, [*DATABASE_TABLES, *SHOP_LEDGERS], database)
    return count_rows(
        spark, {name: spark.table(f"{database}.{name}") for name in table_names}
    )


def publish_reports(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    as_of: datetime = AS_OF,
    database: str = "default",
) -> DataFrame:
    """Replace the two summary tables and five views in a catalog database, and return their row counts.

    The summaries are static snapshots. The views reflect every later commit to the shop's store, which is
    ``output`` unless the shop was opened with its own store.
    """
    shop = Shop.open(spark, source)
    output_is_shop_store = shop.store is not None and str(output) == shop.store.root
    summary_store = shop.store if output_is_shop_store else Store(spark, output)
    shop = replace(shop, store=shop.store or summary_store)
    summary_store.commit(
        [Replace(table, summarize(shop)) for table, summarize in SUMMARIES.items()]
    )
    register_views(shop, summary_store, as_of, database)
    object_kinds = dict.fromkeys(SUMMARIES, "table") | dict.fromkeys(VIEWS, "view")
    return union_by_name(
        spark.sql(
            f"select '{name}' as object_name, '{kind}' as kind, count(*) as row_count from {database}.{name}"
        )
        for name, kind in object_kinds.items()
    )


def query_live_dashboards(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    as_of: datetime = AS_OF,
    database: str = "default",
) -> DataFrame:
    """Publish the dashboards over a copy of the shop, place the logged orders, and query the dashboards.

    Returns each object's row count and control total before and after the orders, read from the catalog in a new
    session. A rerun keeps the existing summaries and the original "before" baseline, and places only pending orders.
    """
    shop = Shop.for_update(spark, source, output)
    tables_to_copy = [
        table for table in DASHBOARD_TABLES if not shop.has_changed(table)
    ]
    changes = [
        Replace(
            table,
            conform_to_schema(shop[table], get_stored_columns(table)),
            write=write_compact,
        )
        for table in tables_to_copy
    ]
    changes += [
        Replace(table, summarize(shop))
        for table, summarize in SUMMARIES.items()
        if table not in shop.store
    ]
    if changes:
        shop.commit(changes)
    register_views(shop, shop.store, as_of, database)
    if not shop.has_changed(_BASELINE_TOTALS_TABLE):
        shop.commit(
            [
                Replace(
                    _BASELINE_TOTALS_TABLE,
                    _query_control_totals(spark, database, "before"),
                )
            ]
        )
    place_orders(spark, shop)
    return shop.store.read(_BASELINE_TOTALS_TABLE).union(
        materialize(_query_control_totals(spark, database, "after"), spark)
    )


def register_tables(shop: Shop, tables: Sequence[str], database: str) -> list[str]:
    """Register tables in a catalog database and return their names, including child tables in a normalized store."""
    backing_db = _exposed(shop, tables)
    shop.spark.sql(f"create database if not exists {database}")
    table_names = _get_stored_table_names(shop, tables)
    for name in table_names:
        create_or_alter_view(
            shop.spark, f"{database}.{name}", f"select * from {backing_db}.{name}"
        )
    return table_names


def register_views(
    shop: Shop, summary_store: Store, as_of: datetime = AS_OF, database: str = "default"
) -> None:
    """Register the stored summaries and dashboard views in the catalog without evaluating them."""
    backing_db = _exposed(shop, [*DASHBOARD_TABLES, "refunds"])
    summary_db = (
        backing_db if summary_store is shop.store else publish_snapshot(summary_store)
    )
    shop.spark.sql(f"create database if not exists {database}")
    for table in SUMMARIES:
        create_or_alter_view(
            shop.spark, f"{database}.{table}", f"select * from {summary_db}.{table}"
        )

    substitutions = {
        table: f"{backing_db}.{table}" for table in (*DASHBOARD_TABLES, "refunds")
    }
    substitutions |= {table: f"{database}.{table}" for table in SUMMARIES}
    if shop.is_normalized:
        substitutions |= {
            table: build_denormalized_sql(table, backing_db)
            for table in DASHBOARD_TABLES
        }
    substitutions["exported_refunds"] = (
        "" if shop.is_normalized else _EXPORTED_REFUNDS_SQL.format(**substitutions)
    )
    for view in VIEWS:
        sql_template = (files(__package__) / "views" / f"{view}.sql").read_text(
            encoding="utf-8"
        )
        create_or_alter_view(
            shop.spark,
            f"{database}.{view}",
            sql_template.format(as_of=as_of, **substitutions),
        )


def _exposed(shop: Shop, tables: Sequence[str]) -> str:
    """Publish the shop's store to the catalog, adding any missing ``tables``, and return its database name."""
    initial_changes = shop.starting_points(_get_stored_table_names(shop, tables))
    copies = [change for change in initial_changes if isinstance(change, Replace)]
    if copies or PUBLISHED not in shop.store.marks:
        shop.commit(copies, {PUBLISHED: 1})
    # Stage the export's tables without committing them, so the store is not tied to this export.
    return publish_snapshot(
        shop.store.stage(
            [change for change in initial_changes if isinstance(change, Declare)]
        )
    )


def _get_stored_table_names(shop: Shop, tables: Sequence[str]) -> list[str]:
    return sorted(set().union(*map(parts_of, tables)) if shop.is_normalized else tables)


def _query_control_totals(spark: SparkSession, database: str, phase: str) -> DataFrame:
    reader_session = spark.newSession()
    return union_by_name(
        reader_session.table(f"{database}.{name}").selectExpr(
            f"'{name}' as object_name",
            f"'{phase}' as phase",
            "count(*) as row_count",
            f"cast({f'coalesce(sum({column}), 0)' if column else 'null'} as decimal(38,2)) as total",
        )
        for name, column in CONTROL_TOTALS.items()
    )
