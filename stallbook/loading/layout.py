"""Bucketed, sorted and partitioned table copies that speed up joins, scans and lookups, like database indexes."""

from collections.abc import Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr, lit, pmod, xxhash64

from stallbook.functions.dates import month_start
from stallbook.loading.buckets import (
    ClusteredCopy,
    KeyDisjointParts,
    plan_clustered_copy,
)
from stallbook.operators.joins import union_by_name
from stallbook.operators.ordered import OrderedGroups
from stallbook.reports.measures import monthly_sales, revenue_by
from stallbook.session import get_shuffle_partitions
from stallbook.sources.changes import Replace
from stallbook.sources.scratch import write_parquet
from stallbook.sources.shop import Shop, Source
from stallbook.sources.store import Store

ORDER_KEYS = {"orders": "id", "order_items": "order_id", "payments": "order_id"}
PROJECTION = ("order_id", "product_id", "quantity", "unit_price")
PROJECTION_TABLE = "order_items_projection"
BY_CUSTOMER = "orders_by_customer"
BY_PRODUCT = "order_items_by_product"
BY_SELLER = "order_items_by_seller"


def cluster_table(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    table: str,
    keys: Sequence[str],
    sort_by: Sequence[str] = (),
    buckets: int | None = None,
) -> DataFrame:
    """Create or replace a copy of a table, bucketed by ``keys`` and sorted by ``keys`` then ``sort_by``.

    Hot keys are salted into sub-buckets so their rows are read in parallel. With ``ClusteredCopy``, joins and
    aggregations on the keys do not shuffle the copy. ``buckets`` defaults to the number of shuffle partitions.
    """
    store = Store(spark, output)
    store.commit(
        _plan_clustered_table(Shop.open(spark, source), table, keys, sort_by, buckets)
    )
    return ClusteredCopy.read(store, _copy_name(table, keys)).rows


def cluster_tables(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    buckets: int | None = None,
) -> DataFrame:
    """Create or replace copies of orders, order lines and payments, co-bucketed by order id.

    Returns totals, computed from the copies, for every order id present in any of them.
    """
    shop = Shop.open(spark, source)
    store = Store(spark, output)
    store.commit(
        [
            change
            for table, key in ORDER_KEYS.items()
            for change in _plan_clustered_table(shop, table, [key], (), buckets)
        ]
    )
    orders, lines, payments = (
        ClusteredCopy.read(store, _copy_name(table, [key]))
        for table, key in ORDER_KEYS.items()
    )
    copies = [
        orders.select("total_amount", "true as is_order", keys=["order_id"]),
        lines.select("quantity", "true as is_line"),
        payments.select("true as is_payment"),
    ]
    is_hot_key = reduce(or_, (copy.is_hot() for copy in copies))
    parts = [
        union_by_name(copy.parts[0] for copy in copies).filter(~is_hot_key),
        union_by_name(copy.rows for copy in copies).filter(is_hot_key),
    ]
    return KeyDisjointParts(["order_id"], parts).aggregate(
        expr("count(is_order) > 0 as has_order"),
        expr("max(total_amount) as total_amount"),
        expr("count(is_line) as line_count"),
        expr("coalesce(sum(quantity), 0) as units"),
        expr("count(is_payment) as payment_count"),
    )


def product_markdowns(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    buckets: int | None = None,
) -> DataFrame:
    """Return, for each product sold, the number of order lines below list price and the resulting lost revenue.

    Order lines and products are read from copies co-bucketed by product id, each rebuilt if missing or stale.
    Order lines are not shuffled, and those of a hot product are read in parallel.
    """
    shop = Shop.open(spark, source)
    store = Store(spark, output)
    bucket_keys = {"order_items": "product_id", "products": "id"}
    copy_names = {table: _copy_name(table, [key]) for table, key in bucket_keys.items()}
    if stale_tables := [
        table
        for table, name in copy_names.items()
        if not _is_copy_current(shop, store, name, table)
    ]:
        store.commit(
            [
                change
                for table in stale_tables
                for change in _plan_clustered_table(
                    shop, table, [bucket_keys[table]], (), buckets
                )
            ]
        )
    lines, products = (ClusteredCopy.read(store, name) for name in copy_names.values())
    priced_lines = lines.select("quantity", "unit_price").join(
        products.select("base_price", keys=["product_id"]), "left"
    )
    markdown_expr = "sum(greatest(base_price - unit_price, 0) * quantity)"
    return priced_lines.aggregate(
        expr("max(base_price) as base_price"),
        expr("count(*) as line_count"),
        expr("count_if(unit_price < base_price) as lines_below_list"),
        expr("cast(sum(unit_price * quantity) as decimal(38,2)) as revenue"),
        expr(f"cast(coalesce({markdown_expr}, 0) as decimal(38,2)) as markdown"),
    )


def with_clustered_copies(shop: Shop, store: Store) -> Shop:
    """Return a shop that reads from the copies in ``store``, raising an error if any copy it would use is stale.

    Copies written by ``cluster_tables`` take precedence over those written by ``cluster_table``. Joins and
    aggregations on a copy's keys avoid a shuffle. With hot keys, this still holds for monthly seller revenue from
    copies bucketed by order, and for product revenue from order lines bucketed by product. Without the latter,
    product revenue is read from the order line projection.
    """
    bucketed_names = [
        name for name, copy in store.tables.items() if "has_hot_keys" in copy.properties
    ]
    order_bucketed_names = [
        name
        for table, key in ORDER_KEYS.items()
        if (name := _copy_name(table, [key])) in bucketed_names
    ]
    copy_names = {
        store.tables[name].properties["table"]: name
        for name in bucketed_names + order_bucketed_names
    }
    source_tables = {name: table for table, name in copy_names.items()} | (
        {PROJECTION_TABLE: "order_items"} if PROJECTION_TABLE in store else {}
    )
    if not source_tables:
        raise FileNotFoundError(f"no copies are stored in {store.root}")
    if stale_copies := [
        name
        for name, table in source_tables.items()
        if not _is_copy_current(shop, store, name, table)
    ]:
        raise ValueError(
            f"the source has changed since {', '.join(stale_copies)} was written to {store.root}"
        )
    copies = {
        table: ClusteredCopy.read(store, name) for table, name in copy_names.items()
    }
    table_overrides = {table: copy.rows for table, copy in copies.items()}
    if PROJECTION_TABLE in store:
        table_overrides["product_revenue"] = revenue_by(
            store.read(PROJECTION_TABLE), "product_id"
        )
    return shop.with_tables(
        **table_overrides
        | _compute_bucketed_measures(copies.get("order_items"), copies.get("orders"))
    )


def order_items_projection(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Create or replace a narrow projection of the order lines for revenue scans, sorted by order id, and return it."""
    store = Store(spark, output)
    store.commit([_plan_projection_copy(Shop.open(spark, source))])
    return store.read(PROJECTION_TABLE)


def sales_from_line_copies(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    product_id: int | None = None,
    seller_id: int | None = None,
    shards: int = 8,
) -> DataFrame:
    """Aggregate sales for all products and sellers, or only the given ids, from copies of the order lines.

    Uses a copy sharded by product, a copy sharded by seller and the projection, each rebuilt if missing or stale.
    A lookup reads one of a copy's ``shards`` partitions and skips the row groups of other ids. ``counterparts`` is
    the number of distinct sellers for a product, or distinct products for a seller.
    """
    shop = Shop.open(spark, source)
    store = Store(spark, output)
    copy_planners = {
        PROJECTION_TABLE: partial(_plan_projection_copy, shop),
        BY_PRODUCT: partial(
            _plan_sharded_copy,
            shop,
            "order_items",
            BY_PRODUCT,
            "product_id",
            ["order_id"],
            shards,
        ),
        BY_SELLER: partial(
            _plan_sharded_copy,
            shop,
            "order_items",
            BY_SELLER,
            "seller_id",
            ["order_id"],
            shards,
        ),
    }
    if changes := [
        plan_copy()
        for name, plan_copy in copy_planners.items()
        if not _is_copy_current(shop, store, name, "order_items")
    ]:
        store.commit(changes)
    if product_id is None and seller_id is None:
        product_lines_df = store.read(BY_PRODUCT)
        amounts_df = store.read(PROJECTION_TABLE)
        seller_lines_df = store.read(BY_SELLER)
    else:
        product_lines_df = amounts_df = _lookup_by_shard_key(
            store, BY_PRODUCT, "product_id", product_id
        )
        seller_lines_df = _lookup_by_shard_key(store, BY_SELLER, "seller_id", seller_id)
    return _aggregate_sales("product", "seller_id", product_lines_df, amounts_df).union(
        _aggregate_sales("seller", "product_id", seller_lines_df, seller_lines_df)
    )


def customer_orders(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    customer_id: int | None = None,
    shards: int = 8,
) -> DataFrame:
    """List one customer's orders, newest first. Defaults to the lowest customer id.

    Reads a copy split into ``shards`` partitions and sorted by customer within each, rebuilding it if missing
    or stale. A lookup reads one partition and skips other customers' row groups.
    """
    shop = Shop.open(spark, source)
    store = Store(spark, output)
    newest_first = [desc("created_at"), "id"]
    if not _is_copy_current(shop, store, BY_CUSTOMER, "orders"):
        store.commit(
            [
                _plan_sharded_copy(
                    shop, "orders", BY_CUSTOMER, "customer_id", newest_first, shards
                )
            ]
        )
    if customer_id is None:
        customer_id = store.read(BY_CUSTOMER).selectExpr("min(customer_id)").first()[0]
    orders_df = _lookup_by_shard_key(
        store, BY_CUSTOMER, "customer_id", customer_id
    ).select("id", "total_amount", "created_at")
    return (
        OrderedGroups.of(orders_df, [], newest_first)
        .with_row_number("list_position")
        .rows
    )


def _compute_bucketed_measures(
    lines: ClusteredCopy | None, orders: ClusteredCopy | None
) -> dict[str, DataFrame]:
    """Compute the shared report aggregates that these copies support without shuffling the order lines."""
    line_keys, order_keys = (copy and list(copy.keys) for copy in (lines, orders))
    if line_keys == ["product_id"]:
        return {
            "product_revenue": union_by_name(
                revenue_by(part_df, "product_id") for part_df in lines.parts
            )
        }
    if line_keys == ["order_id"] and order_keys == ["id"]:
        dated_lines = lines.select("seller_id", "quantity", "unit_price").join(
            orders.select("created_at", keys=line_keys)
        )
        return {
            "seller_month_revenue": monthly_sales(
                dated_lines.rows.withColumn("month", month_start("created_at"))
            )
        }
    return {}


def _is_copy_current(shop: Shop, store: Store, copy: str, table: str) -> bool:
    return copy in store and store.tables[copy].properties.get(
        "input"
    ) == shop.fingerprint([table])


def _plan_projection_copy(shop: Shop) -> Replace:
    projection_df = shop["order_items"].select(*PROJECTION).orderBy(*PROJECTION)
    return Replace(
        PROJECTION_TABLE, projection_df, {"input": shop.fingerprint(["order_items"])}
    )


def _plan_sharded_copy(
    shop: Shop, table: str, copy: str, key: str, order: list[Column | str], shards: int
) -> Replace:
    # Range partitioning includes the secondary sort columns, so a hot key's rows are written by multiple tasks.
    sorted_df = (
        shop[table]
        .withColumn("shard", _shard_id(col(key), shards))
        .orderBy("shard", key, *order)
    )
    properties = {"shards": shards, "input": shop.fingerprint([table])}
    return Replace(
        copy, sorted_df, properties, partial(write_parquet, partition_by="shard")
    )


def _lookup_by_shard_key(
    store: Store, copy: str, key: str, value: int | None
) -> DataFrame:
    lookup_value = lit(value).cast("bigint")
    shards = store.tables[copy].properties["shards"]
    return (
        store.read(copy)
        .filter(col("shard") == _shard_id(lookup_value, shards))
        .filter(col(key) == lookup_value)
    )


def _aggregate_sales(
    dimension: str, counterpart_column: str, lines_df: DataFrame, amounts_df: DataFrame
) -> DataFrame:
    key = f"{dimension}_id"
    counts_df = lines_df.groupBy(key).agg(
        expr("count(*) as line_count"),
        expr("count(distinct order_id) as order_count"),
        expr(f"count(distinct {counterpart_column}) as counterparts"),
    )
    totals_df = amounts_df.groupBy(key).agg(
        expr("sum(quantity) as units"),
        expr("cast(sum(unit_price * quantity) as decimal(38,2)) as revenue"),
    )
    metric_columns = ("line_count", "order_count", "units", "revenue", "counterparts")
    return counts_df.join(totals_df, key).selectExpr(
        f"'{dimension}' as dimension", f"{key} as key_id", *metric_columns
    )


def _plan_clustered_table(
    shop: Shop,
    table: str,
    keys: Sequence[str],
    sort_by: Sequence[str],
    buckets: int | None,
) -> list[Replace]:
    properties = {"table": table, "input": shop.fingerprint([table])}
    buckets = buckets or get_shuffle_partitions(shop.spark)
    return plan_clustered_copy(
        _copy_name(table, keys), shop[table], keys, sort_by, buckets, properties
    )


def _copy_name(table: str, keys: Sequence[str]) -> str:
    return f"{table}_by_{'_'.join(keys)}"


def _shard_id(customer_id: Column, shards: int) -> Column:
    return pmod(xxhash64(customer_id), lit(shards))
