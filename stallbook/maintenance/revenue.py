"""Incremental maintenance of the monthly revenue table, keyed by seller and month."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from stallbook.defaults import REVENUE_SNAPSHOT_BEFORE
from stallbook.functions.dates import timestamp_literal, month_label
from stallbook.functions.money import TOTAL_TYPE, from_cents, line_cents
from stallbook.operators.joins import attach, look_up, union_by_name, unseen
from stallbook.reports.measures import order_months
from stallbook.sources.changes import Append, Change, Delete, Upsert
from stallbook.sources.increments import read_increment
from stallbook.sources.schemas import SELLER_MONTH_KEY
from stallbook.sources.scratch import materialize
from stallbook.sources.shop import Shop, Source

_TABLE = "monthly_revenue"


def add_revenue(stored: DataFrame, revenue_deltas: DataFrame) -> DataFrame:
    """Return the seller-months in ``revenue_deltas`` with their ``cents`` added to any stored ``monthly_revenue``.

    The other stored columns are preserved, and the old value is kept as ``previous_revenue``.
    """
    revenue_expr = (
        f"cast(coalesce(monthly_revenue + gain, monthly_revenue, gain) as {TOTAL_TYPE})"
    )
    return (
        revenue_deltas.withColumn("gain", from_cents("cents"))
        .join(stored, SELLER_MONTH_KEY, "left")
        .withColumns(
            {
                "previous_revenue": col("monthly_revenue"),
                "monthly_revenue": expr(revenue_expr),
            }
        )
    )


def join_incremental_lines(
    shop: Shop,
    orders: DataFrame,
    lines: DataFrame,
    orders_table: str,
    pending_table: str,
) -> tuple[DataFrame, list[Change]]:
    """Return seller-month revenue deltas for new orders and lines, and the changes that persist the join state.

    New lines are joined to all orders seen so far, whose months are stored in ``orders_table``. Unmatched lines are
    buffered in ``pending_table`` and joined only to new orders in later runs. Each order and each line must be
    passed exactly once.
    """
    known_orders = orders.union(shop.near(orders_table, lines))
    resolved_lines = attach(shop.near(pending_table, orders), orders, ["order_id"])
    totals = materialize(
        union_by_name(
            [
                look_up(lines.withColumn("lines", lit(1)), known_orders, ["order_id"]),
                resolved_lines,
            ]
        )
        .groupBy(
            "seller_id", "month", expr("if(month is null, order_id, null) as order_id")
        )
        .agg(expr("sum(cents) as cents"), expr("sum(lines) as lines"))
    )
    revenue_deltas = totals.filter("month is not null").withColumn(
        "order_month", month_label("month")
    )
    deletes = (
        [Delete(pending_table, resolved_lines.select("order_id"))]
        if shop.has_changed(pending_table)
        else []
    )
    return revenue_deltas, [
        Append(orders_table, orders),
        *deletes,
        Append(pending_table, totals.filter("month is null")),
    ]


def refresh_monthly_revenue(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    snapshot_before: datetime = REVENUE_SNAPSHOT_BEFORE,
) -> DataFrame:
    """Incrementally refresh the stored seller-month revenue from new sales.

    The first run starts with a snapshot of the orders created before ``snapshot_before``. Later runs read only new
    files. Each line is counted once, when both it and its order have arrived, even if a file is redelivered.
    Returns the table with each row's previous revenue and change kind for the latest merge.
    """
    shop = Shop.for_update(spark, source, output)
    if _TABLE not in shop.store.marks:
        _merge_revenue(
            shop,
            shop["orders"].filter(
                col("created_at") < timestamp_literal(snapshot_before)
            ),
            [],
        )
    orders_increment = read_increment(shop, "orders", "dated_orders")
    _merge_revenue(shop, orders_increment.rows, orders_increment.progress)
    in_latest_merge = f"merge = {shop.store.marks[_TABLE]}"
    return shop[_TABLE].selectExpr(
        *SELLER_MONTH_KEY,
        "monthly_revenue",
        f"if({in_latest_merge}, previous_revenue, monthly_revenue) as previous_revenue",
        f"if({in_latest_merge}, change_kind, 'unchanged') as change_kind",
    )


def _merge_revenue(shop: Shop, orders: DataFrame, progress: list[Change]) -> None:
    """Upsert revenue from ``orders`` and any unprocessed lines, rewriting only the affected months."""
    increment = read_increment(shop, "order_items", "counted_lines")
    months = order_months(orders).select("order_id", "month")
    sales = increment.rows.filter("seller_id is not null").select(
        "id", "order_id", "seller_id", line_cents().alias("cents")
    )
    new_lines = unseen(sales, shop.near("counted_lines", sales), ["id"])
    new_orders = unseen(months, shop.near("dated_orders", months), ["order_id"])
    deltas, changes = join_incremental_lines(
        shop, new_orders, new_lines, "dated_orders", "undated_lines"
    )
    changes += [Append("counted_lines", new_lines), *increment.progress, *progress]

    merge_id = shop.store.marks.get(_TABLE, 0)
    # Record the snapshot and the next merge even if empty. Skip later empty merges to preserve the last change report.
    if merge_id < 2 or not deltas.isEmpty():
        merge_id += 1
        kind = expr("if(merge is null, 'inserted', 'updated')")
        merged = add_revenue(shop.near(_TABLE, deltas), deltas).withColumns(
            {"change_kind": kind, "merge": lit(merge_id)}
        )
        changes.append(Upsert(_TABLE, merged, SELLER_MONTH_KEY))
    shop.commit(changes, {_TABLE: merge_id})
