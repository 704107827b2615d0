"""Return processing: return window validation, restocking and refunds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from stallbook.lifecycle.outcomes import (
    NOT_FOUND,
    select_order_fields,
    pending,
    record_outcomes,
    read_outcomes,
    with_new_ids,
    validate_requests,
)
from stallbook.lifecycle.refunds import build_refund_changes, select_payment_fields
from stallbook.maintenance.stock_rules import (
    PROCESS_RETURN,
    adjust_stock,
    get_first_warehouses,
)
from stallbook.operators.joins import attach, look_up, union_by_name
from stallbook.operators.ordered import OrderedGroups
from stallbook.sources.changes import Append
from stallbook.sources.schemas import STOCK_KEY
from stallbook.sources.scratch import materialize
from stallbook.sources.shop import Shop, Source

ACTION = "process_return"
WINDOW_DAYS = 7

# Rejection rules, in order of precedence. The return window never expires for an order without a delivery time.
REFUSALS = {
    NOT_FOUND: "created_at is null or line_order_id is distinct from order_id",
    f"Return window has expired — must be within {WINDOW_DAYS} days of delivery": (
        f"datediff(requested_at, delivered_at) > {WINDOW_DAYS}"
    ),
}

_DETAIL_COLUMNS = (
    "return_id",
    "refund_amount",
    "payment_id",
    "quantity",
    "warehouse_id",
)


def process_returns(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    restock_once: bool = False,
    refund_line: bool = False,
) -> DataFrame:
    """Process each pending return request atomically and return every request's outcome.

    An accepted request records the return, restocks the line item at every warehouse and refunds the full
    order total against the order's successful payment with the lowest id, if one remains.
    ``restock_once`` restocks only the first warehouse, and ``refund_line`` refunds only the line item's value.
    """
    shop = Shop.for_update(spark, source, output)
    inventory = shop["inventory"]
    with_line_item = look_up(
        pending(shop, ACTION),
        select_line_fields(shop["order_items"]),
        ["order_item_id"],
    )
    requests = look_up(
        with_line_item, select_order_fields(shop["orders"]), ["order_id"]
    )
    validated = materialize(validate_requests(requests, REFUSALS))
    accepted = validated.filter("accepted")
    refunded = _with_payments(
        assign_return_ids(shop, accepted), shop["payments"], accepted
    )
    if refund_line:
        refunded = refunded.withColumn("refund_amount", expr("unit_price * quantity"))
    returns = with_warehouse(refunded, inventory)
    restock_keys = STOCK_KEY if restock_once else ["product_id"]
    shop.commit(
        [
            record_outcomes(ACTION, outcomes(validated, returns)),
            Append("returns", build_return_rows(returns)),
            adjust_stock(returns.selectExpr(*restock_keys, "quantity as change")),
            Append(
                "stock_movements",
                PROCESS_RETURN.movements(to_event_lines(returns), inventory),
            ),
            *build_refund_changes(returns),
        ]
    )
    return read_outcomes(shop, ACTION, "accepted", "reason", *_DETAIL_COLUMNS)


def select_line_fields(order_items: DataFrame) -> DataFrame:
    """Select the line item columns needed to process returns."""
    return order_items.selectExpr(
        "id as order_item_id",
        "order_id as line_order_id",
        "product_id",
        "quantity",
        "unit_price",
    )


def assign_return_ids(shop: Shop, accepted: DataFrame) -> DataFrame:
    """Add ``return_id`` and ``refund_amount`` to accepted returns."""
    return with_new_ids(accepted, return_id=shop["returns"]).withColumn(
        "refund_amount", col("total_amount")
    )


def with_warehouse(returns: DataFrame, inventory: DataFrame) -> DataFrame:
    """Add the ``warehouse_id`` that each accepted return is recorded against, and materialize the result."""
    return materialize(
        attach(returns, get_first_warehouses(inventory), ["product_id"], "left")
    )


def outcomes(validated: DataFrame, returns: DataFrame) -> DataFrame:
    """Union accepted returns with rejected requests, leaving the detail columns null for the latter."""
    return union_by_name(
        [
            returns,
            validated.filter("not accepted").select(
                "seq", "action", "accepted", "reason", "order_id"
            ),
        ]
    )


def build_return_rows(returns: DataFrame) -> DataFrame:
    """Build the rows to insert into the returns table for accepted returns."""
    return returns.selectExpr(
        "return_id as id",
        "order_id",
        "order_item_id",
        "customer_id",
        "reason_code",
        "item_condition",
        "true as return_window_valid",
    )


def to_event_lines(returns: DataFrame) -> DataFrame:
    """Convert accepted returns to the event line schema expected by stock rules."""
    return returns.selectExpr(
        "seq", "return_id as source_id", "order_item_id", "product_id", "quantity"
    )


def _with_payments(
    returns: DataFrame, payments: DataFrame, accepted: DataFrame
) -> DataFrame:
    # Each return consumes one payment, so join an order's k-th return to its k-th successful payment.
    successful = select_payment_fields(payments).filter("payment_status = 'success'")
    candidates = materialize(
        attach(successful, accepted.select("order_id").distinct(), ["order_id"])
    )
    ranked_payments = (
        OrderedGroups.of(candidates, ["order_id"], ["payment_id"])
        .with_row_number("turn")
        .rows
    )
    ranked_returns = (
        OrderedGroups.of(returns, ["order_id"], ["seq"], sized_by=accepted)
        .with_row_number("turn")
        .rows
    )
    return ranked_returns.join(ranked_payments, ["order_id", "turn"], "left")
