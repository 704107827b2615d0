"""Streaming aggregations for product ratings, carts and revenue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from stallbook.functions.money import line_cents
from stallbook.maintenance.revenue import add_revenue, join_incremental_lines
from stallbook.operators.joins import union_by_name
from stallbook.reports.carts import CART_KEY, get_latest_cart_items
from stallbook.reports.measures import order_months, rating_totals, filter_ratings
from stallbook.sources.changes import Change, Upsert
from stallbook.sources.schemas import SELLER_MONTH_KEY
from stallbook.sources.shop import Shop, Source
from stallbook.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    StreamSpec,
    StreamOptions,
    read_table_stream,
    run_streams,
    read_static_side,
)


def stream_product_ratings(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    pace: StreamOptions = DEFAULT_STREAM_OPTIONS
) -> DataFrame:
    """Maintain the rating count and average for each known product, and return the stored table."""
    shop = Shop.for_update(spark, source, output)

    def plan_upsert(batch_df: DataFrame) -> list[Change]:
        products = read_static_side(
            shop, "live_ratings", "product_ids", batch_df.selectExpr("product_id as id")
        )
        matched_ratings = batch_df.join(
            products.selectExpr("id as product_id"), "product_id"
        )
        return [Upsert("live_ratings", matched_ratings, ["product_id"])]

    totals = rating_totals(filter_ratings(read_table_stream(shop, "feedback", pace)))
    run_streams(
        shop, pace, StreamSpec("live_ratings", totals, plan_upsert, is_aggregate=True)
    )
    return shop["live_ratings"]


def stream_latest_cart_items(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    pace: StreamOptions = DEFAULT_STREAM_OPTIONS
) -> DataFrame:
    """Maintain the latest cart item for each cart and product, and return the stored table.

    A late-arriving older record does not overwrite a newer one.
    """
    shop = Shop.for_update(spark, source, output)

    def plan_upsert(batch_df: DataFrame) -> list[Change]:
        return [Upsert("live_carts", batch_df, CART_KEY)]

    latest_items = get_latest_cart_items(read_table_stream(shop, "cart_items", pace))
    run_streams(
        shop,
        pace,
        StreamSpec("live_carts", latest_items, plan_upsert, is_aggregate=True),
    )
    return shop["live_carts"]


def stream_monthly_revenue(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    pace: StreamOptions = DEFAULT_STREAM_OPTIONS
) -> DataFrame:
    """Maintain monthly revenue per seller from separate order and order line streams, and return the stored table.

    A line is counted once its order arrives, however late. A stream-stream join would have to keep
    every line in state indefinitely; this job stores only each order's month and the unmatched lines.
    """
    shop = Shop.for_update(spark, source, output)
    lines = read_table_stream(shop, "order_items", pace).filter("seller_id is not null")
    events = union_by_name(
        [
            order_months(read_table_stream(shop, "orders", pace)).drop("customer_id"),
            lines.select("order_id", "seller_id", line_cents().alias("cents")),
        ]
    )
    run_streams(
        shop,
        pace,
        StreamSpec(
            "live_revenue",
            events,
            lambda batch_df: _plan_revenue_updates(shop, batch_df),
        ),
    )
    return shop["live_revenue"]


def _plan_revenue_updates(shop: Shop, events: DataFrame) -> list[Change]:
    orders = events.filter("month is not null").select("order_id", "month")
    lines = events.filter("month is null").drop("month")
    revenue_deltas, changes = join_incremental_lines(
        shop, orders, lines, "arrived_orders", "waiting_lines"
    )
    merged_revenue = add_revenue(
        shop.near("live_revenue", revenue_deltas), revenue_deltas
    )
    updated_revenue = merged_revenue.withColumn(
        "line_count", expr("coalesce(line_count, 0) + lines")
    )
    return [Upsert("live_revenue", updated_revenue, SELLER_MONTH_KEY), *changes]
