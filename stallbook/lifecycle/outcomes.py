"""Shared helpers for request jobs: finding pending requests and recording their outcomes.

Outcomes are committed together with their effects, so a rerun skips exactly the requests already applied.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from stallbook.functions.text import render_first_match
from stallbook.operators.hot_keys import with_group_totals
from stallbook.operators.joins import filter_to_key_range, unseen
from stallbook.operators.ordered import OrderedGroups
from stallbook.sources.changes import Append, Update
from stallbook.sources.requests import get_distinct_requests, filter_by_action
from stallbook.sources.shop import Shop

OUTCOMES_TABLE = "request_outcomes"
INVALID = "Invalid request"
NOT_FOUND = "Not found"

# (success, failure) message templates for each action.
MESSAGES = {
    "place_order": (
        "Order placed successfully — order id {order_id}",
        "Order failed — everything rolled back",
    ),
    "cancel_order": (
        "Order {order_id} cancelled successfully",
        "Cancellation failed — rolled back",
    ),
    "refund_payment": (
        "Refund of Rs {refund_amount} processed successfully",
        "Refund failed — rolled back",
    ),
    "update_inventory": (
        "Inventory updated successfully",
        "Inventory update failed — rolled back",
    ),
    "mark_order_delivered": (
        "Order {order_id} marked as delivered and invoice generated",
        "Failed to mark order as delivered",
    ),
    "process_return": (
        "Return {return_id} processed and refund issued successfully",
        "Return process failed — everything rolled back",
    ),
    "status_change": ("Order {order_id} is now {new_status}", "Status change ignored"),
    "stock_count": ("Stock count recorded", "Stock count ignored"),
}


def read_request_log(shop: Shop, action: str) -> DataFrame:
    """Return an action's raw log rows, including duplicates. This is the cheapest input for estimating group sizes."""
    return filter_by_action(shop["request_log"], action)


def pending(shop: Shop, action: str) -> DataFrame:
    """Return an action's deduplicated requests that have no stored outcome yet."""
    raw_requests = read_request_log(shop, action)
    processed = filter_to_key_range(
        shop.near(OUTCOMES_TABLE, raw_requests), raw_requests, "seq"
    )
    return unseen(
        get_distinct_requests(shop["request_log"], action), processed, ["seq"]
    )


def validate_requests(
    requests: DataFrame, rejection_rules: dict[str, str]
) -> DataFrame:
    """Add ``reason`` from the first matching rejection rule, and ``accepted``, which is true if none matches."""
    return requests.withColumn(
        "reason", render_first_match(rejection_rules)
    ).withColumn("accepted", expr("reason is null"))


def passes(rejection_rules: dict[str, str]) -> str:
    """Build a SQL predicate that is true when no rejection rule matches."""
    return (
        "("
        + " or ".join(f"({condition})" for condition in rejection_rules.values())
        + ") is not true"
    )


def accept_first_valid(
    requests: DataFrame,
    key: str,
    rejection_rules: dict[str, str],
    status_update: tuple[str, str],
    sized_by: DataFrame,
) -> DataFrame:
    """Validate requests, accepting only the first valid one per ``key``.

    ``status_update`` is the status column and its value after a success. Requests after the first valid one
    are validated against that value, so they get the same rejection reason as in sequential processing.
    """
    status_col, new_status = status_update
    aggregations = {"_winner": expr(f"min(if({passes(rejection_rules)}, seq, null))")}
    with_first_valid = with_group_totals(requests, [key], aggregations, sized_by)
    updated = with_first_valid.withColumn(
        status_col, expr(f"if(seq > _winner, '{new_status}', {status_col})")
    )
    return validate_requests(updated.drop("_winner"), rejection_rules)


def max_id(table: DataFrame) -> Column:
    """Return the table's maximum id, or 0 if it is empty, as a scalar subquery."""
    return table.selectExpr("coalesce(max(id), 0)").scalar()


def with_new_ids(accepted: DataFrame, **tables: DataFrame) -> DataFrame:
    """Add one id column per table, assigning consecutive ids in ``seq`` order after that table's maximum id."""
    numbered = OrderedGroups.of(accepted, [], ["seq"]).with_row_number("_nth").rows
    id_columns = {
        column: max_id(table) + col("_nth") for column, table in tables.items()
    }
    return numbered.withColumns(id_columns).drop("_nth")


def record_outcomes(action: str, outcomes: DataFrame) -> Append:
    """Build the append that stores request outcomes with their success or failure messages."""
    success, failure = MESSAGES[action]
    return Append(
        OUTCOMES_TABLE,
        outcomes.withColumn(
            "message", render_first_match({success: "accepted", failure: "true"})
        ),
    )


def read_outcomes(shop: Shop, action: str, *columns: str) -> DataFrame:
    """Return ``seq`` and the given columns for every stored outcome of an action."""
    return shop[OUTCOMES_TABLE].filter(f"action = '{action}'").select("seq", *columns)


def select_order_fields(orders: DataFrame) -> DataFrame:
    """Select the order columns used for validation. After a left join, a null ``created_at`` means no order matched."""
    return orders.selectExpr(
        "id as order_id", "status", "total_amount", "created_at", "delivered_at"
    )


def read_pruned_orders(shop: Shop, df: DataFrame) -> DataFrame:
    """Read orders, pruning partitions that cover no ``order_id`` in ``df``."""
    return shop.near("orders", df.selectExpr("order_id as id"))


def mark_refunded(payments: DataFrame) -> Update:
    """Build the update that marks the given payments as refunded. Their ``id`` values must be unique."""
    return Update("payments", payments.select("id"), {"status": "'refunded'"})
