"""Payment refund processing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from stallbook.lifecycle.outcomes import (
    INVALID,
    NOT_FOUND,
    accept_first_valid,
    read_request_log,
    mark_refunded,
    select_order_fields,
    read_pruned_orders,
    pending,
    record_outcomes,
    read_outcomes,
)
from stallbook.operators.joins import look_up
from stallbook.sources.changes import Append, Change
from stallbook.sources.scratch import materialize
from stallbook.sources.shop import Shop, Source

ACTION = "refund_payment"

# Rejection reasons and their SQL conditions, in order of precedence.
REFUSALS = {
    INVALID: "amount is null or amount <= 0",
    NOT_FOUND: "created_at is null",
    "Payment must be in success status to refund": "payment_status is distinct from 'success'",
    "Refund amount cannot exceed original payment amount": "amount > total_amount",
}


def refund_payments(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Process pending refunds, rejecting any above the order total, and return every request's outcome.

    A payment is refunded at most once: even a partial refund blocks later ones.
    """
    shop = Shop.for_update(spark, source, output)
    pending_requests = pending(shop, ACTION)
    payments = shop.near("payments", pending_requests.selectExpr("payment_id as id"))
    with_payment = look_up(
        pending_requests, select_payment_fields(payments), ["payment_id"]
    )
    requests = look_up(
        with_payment,
        select_order_fields(read_pruned_orders(shop, with_payment)),
        ["order_id"],
    )
    status_update = ("payment_status", "refunded")
    validated = accept_first_valid(
        requests, "payment_id", REFUSALS, status_update, read_request_log(shop, ACTION)
    )
    validated = materialize(with_refund_amount(validated))
    shop.commit(
        [
            record_outcomes(ACTION, validated),
            *build_refund_changes(validated.filter("accepted")),
        ]
    )
    return read_outcomes(
        shop, ACTION, "payment_id", "accepted", "reason", "refund_amount"
    )


def select_payment_fields(payments: DataFrame) -> DataFrame:
    """Select the payment columns used for validation."""
    return payments.selectExpr(
        "id as payment_id", "order_id", "status as payment_status"
    )


def with_refund_amount(validated: DataFrame) -> DataFrame:
    """Add ``refund_amount``: the requested amount if the request is accepted, otherwise null."""
    return validated.withColumn("refund_amount", expr("if(accepted, amount, null)"))


def build_refund_rows(accepted: DataFrame) -> DataFrame:
    """Build ledger rows for accepted refunds or returns."""
    return accepted.selectExpr(
        "return_id", "payment_id", "refund_amount as amount", "method"
    )


def build_refund_changes(accepted: DataFrame) -> list[Change]:
    """Build the changes that record refunds and mark their payments refunded. Each payment must appear at most once."""
    payment_ids = accepted.selectExpr("payment_id as id").dropna()
    return [Append("refunds", build_refund_rows(accepted)), mark_refunded(payment_ids)]
