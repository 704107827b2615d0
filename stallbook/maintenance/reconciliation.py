"""Reconcile orders against their payments and refunds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.functions.money import TOTAL_TYPE
from stallbook.operators.joins import union_by_name
from stallbook.reports.measures import with_refunds
from stallbook.sources.shop import Shop, Source

_NEVER_PAID = "successful_payments = 0 and refunded_payments = 0"

# Discrepancy flag -> SQL condition. An order may match several rules.
DISCREPANCY_RULES = {
    "unknown_order": "not is_known",
    "unpaid": f"order_status in ('confirmed', 'shipped', 'delivered') and {_NEVER_PAID}",
    "paid_twice": "successful_payments > 1",
    "cancelled_but_paid": "order_status = 'cancelled' and successful_payments > 0",
    "refund_without_payment": f"refunded_amount > 0 and {_NEVER_PAID}",
    "over_refunded": "refunded_amount > 0 and refunded_amount > total_amount",
}

_AGGREGATIONS = {
    "order_status": "max(order_status)",
    "total_amount": "max(total_amount)",
    "successful_payments": "count_if(payment_status = 'success')",
    "refunded_payments": "count_if(payment_status = 'refunded')",
    "refunded_amount": f"cast(coalesce(sum(refund), 0) as {TOTAL_TYPE})",
}


def reconcile_order_payments(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile each order with its payments and refunds, flagging missing or duplicate payments and invalid refunds.

    Returns one row per order id found in orders, payments or returns. The three tables are unioned and aggregated
    rather than joined, which avoids join fan-out and partially aggregates hot keys before the shuffle. Orders with
    a null total are never flagged as over-refunded.
    """
    shop = Shop.open(spark, source)
    returns_df = shop["returns"].selectExpr("id as return_id", "order_id", "refunds")
    events_df = union_by_name(
        [
            shop["orders"].selectExpr(
                "id as order_id",
                "status as order_status",
                "total_amount",
                "true as is_order",
            ),
            shop["payments"].selectExpr("order_id", "status as payment_status"),
            with_refunds(shop, returns_df).selectExpr(
                "order_id", "refund_amount as refund"
            ),
        ]
    )
    agg_exprs = (F.expr(f"{expr} as {alias}") for alias, expr in _AGGREGATIONS.items())
    order_totals_df = events_df.groupBy("order_id").agg(
        *agg_exprs, F.expr("count(is_order) > 0 as is_known")
    )
    flag_exprs = (
        f"({condition}) is true as {discrepancy}"
        for discrepancy, condition in DISCREPANCY_RULES.items()
    )
    return order_totals_df.selectExpr("order_id", *_AGGREGATIONS, *flag_exprs)
