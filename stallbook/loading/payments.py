"""Backfill payment records for order history that was loaded without them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, format_string, lit

from stallbook.functions.draws import draw, random_choice
from stallbook.lifecycle.outcomes import max_id
from stallbook.lifecycle.placement import gateway_reference
from stallbook.maintenance.invoices import build_invoices
from stallbook.operators.joins import unseen
from stallbook.operators.ordered import OrderedGroups
from stallbook.sources.changes import Append
from stallbook.sources.shop import Shop, Source
from stallbook.sources.store import Store

# Supported payment methods.
PAYMENT_METHODS = ["card", "upi", "netbanking", "wallet", "cod"]

PAYMENT_STATUS = """
    case
        when status in ('confirmed', 'shipped', 'delivered') then 'success'
        when status = 'cancelled' then 'failed'
        else 'pending'
    end"""


def derive_payments(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Backfill a payment, its first attempt and, if successful, an invoice for each order without a payment.

    Payment ids are consecutive and assigned by ascending order id. The three tables are committed
    atomically, so ids are stable across reruns. Returns one row per stored payment.
    """
    store = Store(spark, output)
    orders_df = Shop.open(spark, source)["orders"].selectExpr(
        "id as order_id", "status", "total_amount", "created_at"
    )
    max_payment_id = lit(0)
    if "payments" in store:
        orders_df = unseen(orders_df, store.read("payments"), ["order_id"])
        max_payment_id = max_id(store.read("payments"))
    numbered_df = (
        OrderedGroups.of(orders_df, [], ["order_id"]).with_row_number("nth").rows
    )
    tables = build_payment_tables(
        numbered_df.withColumn("payment_id", max_payment_id + col("nth"))
    )
    store.commit([Append(table, df) for table, df in tables.items()])

    attempts_df = store.read("payment_transactions").withColumnRenamed(
        "status", "attempt_status"
    )
    return (
        store.read("payments")
        .selectExpr("order_id", "id as payment_id", "status as payment_status")
        .join(attempts_df, "payment_id")
        .join(store.read("invoices").drop("order_id"), "payment_id", "left")
        .select(
            "order_id",
            "payment_id",
            "payment_status",
            "attempt_number",
            "attempt_status",
            "invoice_number",
        )
    )


def with_payment_details(orders_df: DataFrame) -> DataFrame:
    """Add payment detail columns to orders that have a ``payment_id``.

    Order history has no payment method or gateway codes, so they are generated with the payment id as the seed.
    """
    return orders_df.withColumns(
        {
            "status": expr(PAYMENT_STATUS),
            "method": random_choice(PAYMENT_METHODS, "payment_id, 'method'"),
            "gateway_reference": gateway_reference("payment_id"),
            "attempt_number": lit(1),
            "response_code": format_string(
                "RC%d", draw(100, 999, "payment_id, 'response'")
            ),
            "attempted_at": col("created_at"),
        }
    )


def build_payment_tables(orders_df: DataFrame) -> dict[str, DataFrame]:
    """Build the payment, attempt and invoice rows for orders that have a ``payment_id``."""
    payments_df = with_payment_details(orders_df)
    return {
        "payments": payments_df.selectExpr(
            "payment_id as id", "order_id", "method", "status", "gateway_reference"
        ),
        "payment_transactions": payments_df.select(
            "payment_id", "attempt_number", "status", "response_code", "attempted_at"
        ),
        "invoices": build_invoices(payments_df.filter("status = 'success'")),
    }
