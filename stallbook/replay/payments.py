"""Match each successful payment to the cancellation, refund or return request that refunds it."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc_nulls_first, expr

from stallbook.lifecycle import cancellation, delivery, refunds, returns
from stallbook.lifecycle.outcomes import validate_requests
from stallbook.operators.balances import with_running_balance
from stallbook.operators.joins import attach, union_by_name
from stallbook.operators.ordered import OrderedGroups, running_min
from stallbook.sources.scratch import materialize


def resolve_payment_refunds(history: DataFrame, payments: DataFrame) -> DataFrame:
    """Return the successful payments of affected orders with ``refunded_by``, the refunding ``seq`` or null.

    A cancellation or refund claims a payment at a known ``seq``, unless a return has already refunded it.
    Returns consume an order's payments in id order, so a payment is matched to the next unmatched return
    if and only if that return precedes the claim. Tracking the negated count of matched returns lets this
    be computed as a running balance with a floor.
    """
    accepted = history.filter("accepted")
    log_position = "struct(seq, returns_before)"
    order_summary = accepted.groupBy("order_id").agg(
        expr(
            f"min(if(action = '{cancellation.ACTION}', {log_position}, null)) as cancelled"
        ),
        expr(f"count_if(action = '{returns.ACTION}') as returns"),
    )
    first_refunds = (
        _filter_by_action(accepted, refunds.ACTION)
        .groupBy("payment_id")
        .agg(expr(f"min({log_position}) as asked"))
    )
    successful_payments = refunds.select_payment_fields(payments).filter(
        "payment_status = 'success'"
    )
    payment_claims = (
        attach(successful_payments, order_summary, ["order_id"])
        .join(first_refunds, "payment_id", "left")
        .selectExpr(
            "order_id",
            "payment_id",
            "least(cancelled, asked).seq as claimed_by",
            "coalesce(least(cancelled, asked).returns_before, returns) as earlier_returns",
        )
    )
    payments_by_order = OrderedGroups.of(
        materialize(payment_claims), ["order_id"], ["payment_id"]
    )
    balances = with_running_balance(
        payments_by_order, opening="0", floor="1 - earlier_returns", delta="-1"
    )
    accepted_returns = _filter_by_action(accepted, returns.ACTION).select(
        "order_id", "returns_before", "seq"
    )
    return materialize(
        balances.withColumn(
            "returns_before",
            expr("if(-balance_before < earlier_returns, -balance_before, null)"),
        )
        .join(accepted_returns, ["order_id", "returns_before"], "left")
        .selectExpr(
            "order_id", "payment_id", "coalesce(seq, claimed_by) as refunded_by"
        )
    )


def evaluate_refund_requests(
    history: DataFrame, payment_refunds: DataFrame
) -> DataFrame:
    """Validate each refund request against its payment's status at that point in the log."""
    requests = _filter_by_action(history, refunds.ACTION).join(
        payment_refunds.drop("order_id"), "payment_id", "left"
    )
    with_current_status = requests.withColumn(
        "payment_status", expr("if(refunded_by < seq, 'refunded', payment_status)")
    )
    return refunds.with_refund_amount(
        validate_requests(with_current_status, refunds.REFUSALS)
    )


def match_returns_to_payments(
    history: DataFrame, payment_refunds: DataFrame
) -> DataFrame:
    """Match each accepted return to the ``payment_id`` it refunds, or null if no refundable payment remains."""
    accepted_returns = (
        _filter_by_action(history, returns.ACTION).filter("accepted").drop("payment_id")
    )
    return accepted_returns.join(
        payment_refunds.selectExpr("refunded_by as seq", "payment_id"), "seq", "left"
    )


def evaluate_delivery_requests(
    history: DataFrame, payment_refunds: DataFrame
) -> DataFrame:
    """Return delivery requests, invoiced against the lowest payment id still successful at delivery time."""
    requests = _filter_by_action(history, delivery.ACTION).drop("payment_id")
    accepted_deliveries = requests.filter("accepted").selectExpr(
        "order_id", "seq", "seq as point"
    )
    # In reverse log order, the payments preceding a delivery are those refunded after it or never refunded.
    events = union_by_name(
        [accepted_deliveries, payment_refunds.withColumnRenamed("refunded_by", "point")]
    )
    events_desc = OrderedGroups.of(
        events, ["order_id"], [desc_nulls_first("point"), "payment_id"]
    )
    invoice_payments = events_desc.with_preceding(
        chosen=running_min("payment_id")
    ).rows.selectExpr("seq", "chosen as payment_id")
    return delivery.with_delivery(requests.join(invoice_payments, "seq", "left"))


def refunded_payments(
    payments: DataFrame, history: DataFrame, payment_refunds: DataFrame
) -> DataFrame:
    """Return the ``id`` of each payment to mark as refunded. Cancellations refund payments of any status."""
    cancelled_orders = (
        _filter_by_action(history, cancellation.ACTION)
        .filter("accepted")
        .select("order_id")
        .distinct()
    )
    unsuccessful_payments = attach(
        payments.filter("status is distinct from 'success'"),
        cancelled_orders,
        ["order_id"],
    )
    refunded_ids = payment_refunds.filter("refunded_by is not null").selectExpr(
        "payment_id as id"
    )
    return refunded_ids.union(unsuccessful_payments.select("id"))


def _filter_by_action(history: DataFrame, action: str) -> DataFrame:
    return history.filter(f"action = '{action}'")
