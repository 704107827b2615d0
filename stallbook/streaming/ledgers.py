"""Streaming jobs that append to ledgers.

The ledgers and the lookup tables for orders and order lines are range-partitioned by key. A micro-batch reads
only the files that can contain its keys, and partitions for earlier keys are never rewritten.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stallbook.maintenance.invoices import issue_invoices
from stallbook.maintenance.stock import plan_cancellations, plan_returns, plan_sales
from stallbook.sources.changes import Change
from stallbook.sources.requests import CANCELLATION_FILTER, filter_by_action
from stallbook.sources.shop import Shop, Source
from stallbook.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    StreamSpec,
    StreamOptions,
    read_table_stream,
    run_streams,
    read_static_side,
)


def stream_invoices(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    pace: StreamOptions = DEFAULT_STREAM_OPTIONS
) -> DataFrame:
    """Issue one invoice for each successful payment as it arrives, and return the stored invoices."""
    shop = Shop.for_update(spark, source, output)
    successful_payments = (
        read_table_stream(shop, "payments", pace)
        .filter("status = 'success'")
        .select("id", "order_id", "status")
    )
    run_streams(
        shop,
        pace,
        StreamSpec("invoices", successful_payments, partial(_plan_invoice_batch, shop)),
    )
    return shop["invoices"]


def stream_stock_movements(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    pace: StreamOptions = DEFAULT_STREAM_OPTIONS
) -> DataFrame:
    """Apply and log stock movements as order lines, returns and cancellations arrive, and return the ledger."""
    shop = Shop.for_update(spark, source, output)
    cancellations = filter_by_action(
        read_table_stream(shop, "request_log", pace), "status_change"
    ).filter(CANCELLATION_FILTER)
    run_streams(
        shop,
        pace,
        StreamSpec(
            "sales",
            read_table_stream(shop, "order_items", pace).drop(
                "seller_id", "unit_price"
            ),
            partial(plan_sales, shop),
        ),
        StreamSpec(
            "returns",
            read_table_stream(shop, "returns", pace).select("id", "order_item_id"),
            partial(_plan_return_batch, shop),
        ),
        StreamSpec(
            "cancellations", cancellations, partial(_plan_cancellation_batch, shop)
        ),
    )
    return shop["stock_movements"].select(
        "movement_type",
        "source_id",
        "order_item_id",
        "warehouse_id",
        "product_id",
        "quantity",
        "note",
    )


def _plan_invoice_batch(shop: Shop, payments: DataFrame) -> list[Change]:
    orders = read_static_side(
        shop, "invoices", "order_totals", payments.selectExpr("order_id as id")
    )
    return [issue_invoices(shop, payments, orders)]


def _plan_return_batch(shop: Shop, returns: DataFrame) -> list[Change]:
    order_items = read_static_side(
        shop, "returns", "lines_by_id", returns.selectExpr("order_item_id as id")
    )
    return plan_returns(shop, returns, order_items)


def _plan_cancellation_batch(shop: Shop, cancellations: DataFrame) -> list[Change]:
    return plan_cancellations(
        shop,
        cancellations,
        read_static_side(shop, "cancellations", "lines_by_order", cancellations),
    )
