"""Build each order's history from cancellations, deliveries, status changes, returns and refunds."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, when

from stallbook.functions.text import render_first_match
from stallbook.lifecycle import cancellation, delivery, refunds, returns
from stallbook.lifecycle.outcomes import INVALID, NOT_FOUND, passes
from stallbook.operators.joins import attach, prefilter_by_keys, union_by_name
from stallbook.operators.ordered import OrderedGroups, running_count_if, latest
from stallbook.sources.changes import Update
from stallbook.sources.requests import filter_by_action
from stallbook.sources.scratch import materialize

STATUS_CHANGE = "status_change"

REFUSALS = {
    cancellation.ACTION: cancellation.REJECTION_RULES,
    delivery.ACTION: delivery.REFUSALS,
    returns.ACTION: returns.REFUSALS,
    refunds.ACTION: refunds.REFUSALS,
    STATUS_CHANGE: {INVALID: "new_status is null", NOT_FOUND: "created_at is null"},
}


def order_history(
    log: DataFrame, orders: DataFrame, items: DataFrame, payments: DataFrame
) -> DataFrame:
    """Validate each order-related request against the state of its order at that point in the log.

    ``orders`` has ``placed_seq`` set for orders placed by this log. Each result row has the ``status`` before
    the request, ``sets_status`` if the request sets one, and ``returns_before``, the count of earlier accepted
    returns. Refunds are validated against the initial payment status; ``replay.payments`` finalizes them.

    A logged status change overwrites the status. Between two status changes, the first valid cancellation or
    delivery succeeds and its terminal status rejects the rest, so no row-by-row processing is needed.
    """
    is_reset = _valid_request_condition(STATUS_CHANGE)
    sets_status = f"""
        case
            when {is_reset} then new_status
            when could_close and (closed_at is null or closed_at < reset.seq)
            then if(action = '{cancellation.ACTION}', 'cancelled', 'delivered')
        end"""
    is_accepted_delivery = f"action = '{delivery.ACTION}' and sets_status is not null"
    history = (
        OrderedGroups.of(
            materialize(_build_order_requests(log, orders, items, payments)),
            ["order_id"],
            ["seq"],
        )
        .with_preceding(reset=latest(f"if({is_reset}, struct(seq, new_status), null)"))
        .with_columns(status="coalesce(reset.new_status, status)")
        .with_columns(
            could_close=f"{_valid_request_condition(cancellation.ACTION)} or {_valid_request_condition(delivery.ACTION)}"
        )
        .with_preceding(closed_at=latest("if(could_close, seq, null)"))
        .with_columns(sets_status=sets_status)
        .with_preceding(
            last_set=latest("sets_status"),
            delivered=latest(f"if({is_accepted_delivery}, requested_at, null)"),
        )
        .with_columns(
            status="coalesce(last_set, status)",
            delivered_at="coalesce(delivered, delivered_at)",
        )
        .transform(_with_validation_results)
        .with_preceding(
            returns_before=running_count_if(f"action = '{returns.ACTION}' and accepted")
        )
    )
    return materialize(
        history.rows.drop("reset", "could_close", "closed_at", "last_set", "delivered")
    )


def filter_cancellation_transitions(history: DataFrame) -> DataFrame:
    """Return requests of any action that changed an order from another non-null status to cancelled."""
    return history.filter("sets_status = 'cancelled' and status != 'cancelled'")


def get_items_to_restock(history: DataFrame, items: DataFrame) -> DataFrame:
    """Prefilter order lines for a join with the requests that cancelled an order."""
    return prefilter_by_keys(
        items, history.filter("sets_status = 'cancelled'"), "order_id"
    )


def update_final_order_status(history: DataFrame) -> Update:
    """Build the update that sets each order to the latest status and delivery time in its history."""
    last_delivery = f"max_by(requested_at, if(action = '{delivery.ACTION}', seq, null))"
    final_states = (
        history.filter("sets_status is not null")
        .groupBy(expr("order_id as id"))
        .agg(
            expr("max_by(sets_status, seq) as final_status"),
            expr(f"{last_delivery} as delivered"),
        )
    )
    return Update(
        "orders",
        final_states,
        {"status": "final_status", "delivered_at": "coalesce(delivered, delivered_at)"},
    )


def _build_order_requests(
    log: DataFrame, orders: DataFrame, items: DataFrame, payments: DataFrame
) -> DataFrame:
    requests = union_by_name(
        [
            *(
                filter_by_action(log, action)
                for action in (cancellation.ACTION, delivery.ACTION, STATUS_CHANGE)
            ),
            _enrich_requests(
                filter_by_action(log, returns.ACTION),
                returns.select_line_fields(items),
                "order_item_id",
            ),
            _enrich_requests(
                filter_by_action(log, refunds.ACTION),
                refunds.select_payment_fields(payments),
                "payment_id",
            ),
        ]
    )
    order_details = orders.selectExpr(
        "id as order_id",
        "status",
        "total_amount",
        "created_at",
        "delivered_at",
        "placed_seq",
    )
    created_at_if_placed = expr("if(placed_seq > seq, null, created_at)")
    return _enrich_requests(requests, order_details, "order_id").withColumn(
        "created_at", created_at_if_placed
    )


def _enrich_requests(
    requests: DataFrame, lookup: DataFrame, join_key: str
) -> DataFrame:
    return attach(
        requests, prefilter_by_keys(lookup, requests, join_key), [join_key], "left"
    )


def _valid_request_condition(action: str) -> str:
    return f"(action = '{action}' and {passes(REFUSALS[action])})"


def _with_validation_results(requests: DataFrame) -> DataFrame:
    reasons = (
        when(expr(f"action = '{action}'"), render_first_match(rules))
        for action, rules in REFUSALS.items()
    )
    return requests.withColumn("reason", coalesce(*reasons)).withColumn(
        "accepted", expr("reason is null")
    )
