"""Mark shipped orders as delivered."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from stallbook.functions.dates import epoch_seconds
from stallbook.functions.text import render_template
from stallbook.lifecycle.outcomes import (
    NOT_FOUND,
    accept_first_valid,
    read_request_log,
    select_order_fields,
    read_pruned_orders,
    pending,
    record_outcomes,
    read_outcomes,
)
from stallbook.maintenance.invoices import compute_tax
from stallbook.operators.joins import look_up
from stallbook.sources.changes import Append, Update
from stallbook.sources.scratch import materialize
from stallbook.sources.shop import Shop, Source

ACTION = "mark_order_delivered"
INVOICE_NUMBER_TEMPLATE = "INV-{order_id}-{seconds}"

# Rejection reasons in order of precedence.
REFUSALS = {
    NOT_FOUND: "created_at is null",
    "Order must be in shipped status to mark as delivered": "status is distinct from 'shipped'",
}

_INVOICE_COLUMNS = ("payment_id", "invoice_number", "tax_amount", "invoice_total")


def mark_orders_delivered(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Mark the requested orders as delivered and return each request's outcome.

    Orders with a successful payment are also invoiced, against the successful payment with the lowest id.
    """
    shop = Shop.for_update(spark, source, output)
    pending_requests = pending(shop, ACTION)
    requests = look_up(
        pending_requests,
        select_order_fields(read_pruned_orders(shop, pending_requests)),
        ["order_id"],
    )
    validated = accept_first_valid(
        requests,
        "order_id",
        REFUSALS,
        ("status", "delivered"),
        read_request_log(shop, ACTION),
    )
    validated = materialize(validated)

    accepted = validated.filter("accepted").select("seq", "order_id", "requested_at")
    successful_payments = (
        shop["payments"].filter("status = 'success'").join(accepted, "order_id")
    )
    min_payment_ids = successful_payments.groupBy("seq").agg(
        expr("min(id) as payment_id")
    )
    outcomes = with_delivery(validated.join(min_payment_ids, "seq", "left"))
    delivery_times = accepted.selectExpr("order_id as id", "requested_at")
    order_update = Update(
        "orders",
        delivery_times,
        {"status": "'delivered'", "delivered_at": "requested_at"},
    )
    shop.commit(
        [
            record_outcomes(ACTION, outcomes),
            order_update,
            Append("invoices", invoices(outcomes)),
        ]
    )
    return read_outcomes(
        shop,
        ACTION,
        "order_id",
        "accepted",
        "reason",
        "delivered_at",
        *_INVOICE_COLUMNS
    )


def with_delivery(validated: DataFrame) -> DataFrame:
    """Add ``delivered_at`` for accepted requests, and invoice columns for those with a ``payment_id``."""
    has_payment = expr("payment_id is not null")
    enriched = validated.withColumns(
        {
            "delivered_at": expr("if(accepted, requested_at, null)"),
            "seconds": when(has_payment, epoch_seconds("requested_at")),
            "invoice_total": when(has_payment, col("total_amount")),
        }
    )
    return enriched.withColumns(
        {
            "invoice_number": render_template(INVOICE_NUMBER_TEMPLATE),
            "tax_amount": compute_tax("invoice_total"),
        }
    )


def invoices(outcomes: DataFrame) -> DataFrame:
    """Extract invoice rows from delivery outcomes."""
    invoiced = outcomes.filter("payment_id is not null").select(
        "seq", "order_id", *_INVOICE_COLUMNS
    )
    return invoiced.withColumnRenamed("invoice_total", "total_amount")
