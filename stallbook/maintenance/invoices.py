"""Generate invoices for successful payments."""

from pyspark.sql import Column, DataFrame, SparkSession

from stallbook.functions.money import AMOUNT_TYPE, percent_of
from stallbook.functions.text import render_template
from stallbook.operators.joins import unseen
from stallbook.sources.changes import Append
from stallbook.sources.shop import Shop, Source

TAX_PERCENT = 18
INVOICE_NUMBER = "INV-{order_id}-{payment_id}"


def compute_tax(total_column: str) -> Column:
    """Compute the tax shown on an invoice. It is not added to the total."""
    return percent_of(total_column, str(TAX_PERCENT)).cast(AMOUNT_TYPE)


def build_invoices(payments_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Build one invoice per ``payment_id``, ``order_id``, ``total_amount`` row, keeping ``passthrough_columns``."""
    return payments_df.select(
        "payment_id",
        "order_id",
        render_template(INVOICE_NUMBER).alias("invoice_number"),
        compute_tax("total_amount").alias("tax_amount"),
        "total_amount",
        *passthrough_columns,
    )


def issue_invoices(shop: Shop, payments_df: DataFrame, orders_df: DataFrame) -> Append:
    """Return an ``Append`` of invoices for successful payments that match an order and are not yet invoiced."""
    successful_df = payments_df.filter("status = 'success'").selectExpr(
        "id as payment_id", "order_id"
    )
    invoices_df = build_invoices(
        successful_df.join(orders_df.withColumnRenamed("id", "order_id"), "order_id")
    )
    return Append(
        "invoices",
        unseen(
            invoices_df,
            shop.near("invoices", successful_df),
            ["payment_id", "invoice_number"],
        ),
    )


def invoice_payments(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Invoice every successful payment once, for its order's total, and return the stored invoices."""
    shop = Shop.for_update(spark, source, output)
    shop.commit([issue_invoices(shop, shop["payments"], shop["orders"])])
    return shop["invoices"]
