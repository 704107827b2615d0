"""Reports on orders, order lines, payments and returns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from stallbook.functions.money import from_cents, line_cents, percentage
from stallbook.operators.hot_keys import (
    find_hot_keys,
    skew_safe_left_join,
    with_group_totals,
)
from stallbook.reports.measures import (
    delivered_orders,
    user_emails,
    seller_names,
    product_names,
    with_refunds,
)
from stallbook.sources.shop import Shop, Source


def order_sellers(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per order and distinct seller name, with the customer's email."""
    shop = Shop.open(spark, source)
    lines = shop["order_items"]
    sellers = lines.join(seller_names(shop, "seller_name"), "seller_id").select(
        "order_id", "seller_name"
    )
    if find_hot_keys(lines, ["order_id"]) is None:
        # Repartition by the join key so that deduplication and the join share one shuffle.
        sellers = sellers.repartition("order_id")
    return (
        sellers.distinct()
        .join(_orders_with_email(shop), "order_id")
        .selectExpr(
            "order_id",
            "seller_name",
            "customer_email",
            "order_status as status",
            "total_amount",
            "created_at",
        )
    )


def failed_payment_orders(spark: SparkSession, source: Source) -> DataFrame:
    """List every gateway attempt for failed payments, with order and customer details."""
    shop = Shop.open(spark, source)
    return (
        _select_payments(shop)
        .filter("payment_status = 'failed'")
        .join(_select_orders(shop), "order_id")
        .join(user_emails(shop, "customer_email"), "customer_id")
        .withColumn("attempt", expr("explode(array_compact(attempts))"))
        .select(
            "order_id",
            "payment_id",
            "customer_email",
            "order_status",
            "total_amount",
            "payment_method",
            "payment_status",
            "attempt.attempt_number",
            "attempt.response_code",
            "attempt.attempted_at",
        )
    )


def returns_with_refunds(spark: SparkSession, source: Source) -> DataFrame:
    """List returns with their customer, product, reason and each refund issued."""
    shop = Shop.open(spark, source)
    returns = (
        shop["returns"]
        .withColumnRenamed("id", "return_id")
        .join(shop["orders"].selectExpr("id as order_id"), "order_id")
        .join(
            shop["order_items"].selectExpr("id as order_item_id", "product_id"),
            "order_item_id",
        )
        .join(user_emails(shop, "customer_email"), "customer_id")
        .join(product_names(shop), "product_id")
    )
    return with_refunds(shop, returns).select(
        "return_id",
        "order_id",
        "customer_email",
        "product_name",
        "reason_code",
        "item_condition",
        "refund_amount",
        "refund_method",
    )


def order_line_share(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each order line's percentage of its order's revenue.

    Lines without a matching product are excluded from both the output and the order total.
    """
    shop = Shop.open(spark, source)
    lines = shop["order_items"].select(
        "id", "order_id", "product_id", "quantity", line_cents().alias("cents")
    )
    matched_lines = lines.join(product_names(shop), "product_id")
    return with_group_totals(
        matched_lines, ["order_id"], {"order_cents": F.sum("cents")}, sized_by=lines
    ).select(
        expr("id as order_item_id"),
        "order_id",
        "product_name",
        "quantity",
        from_cents("cents").alias("line_total"),
        from_cents("order_cents").alias("order_total"),
        percentage("cents", "order_cents").alias("pct_of_order"),
    )


def customer_order_history_view(spark: SparkSession, source: Source) -> DataFrame:
    """Left join orders to their payments, returns and refunds, producing one row per combination."""
    shop = Shop.open(spark, source)
    returns = with_refunds(
        shop, shop["returns"].selectExpr("id as return_id", "order_id", "refunds")
    )
    orders_with_payments = skew_safe_left_join(
        _orders_with_email(shop), _select_payments(shop), "order_id"
    )
    return skew_safe_left_join(orders_with_payments, returns, "order_id").selectExpr(
        "order_id",
        "customer_email",
        "order_status",
        "total_amount",
        "created_at",
        "payment_method",
        "payment_status",
        "if(return_id is null, 'No Return', 'Returned') as return_status",
        "refund_amount",
    )


def delivered_order_items(spark: SparkSession, source: Source) -> DataFrame:
    """List the lines of delivered orders, which are candidates for a return."""
    shop = Shop.open(spark, source)
    delivered = delivered_orders(shop).selectExpr("id as order_id", "customer_id")
    lines = shop["order_items"].join(delivered, "order_id")
    return lines.selectExpr("id as order_item_id", "order_id", "customer_id")


def _select_orders(shop: Shop, table: str = "orders") -> DataFrame:
    return shop[table].withColumnsRenamed({"id": "order_id", "status": "order_status"})


def _orders_with_email(shop: Shop) -> DataFrame:
    if "customer_histories" in shop.frames:
        return _select_orders(shop, "customer_histories").withColumnRenamed(
            "email", "customer_email"
        )
    return _select_orders(shop).join(user_emails(shop, "customer_email"), "customer_id")


def _select_payments(shop: Shop) -> DataFrame:
    column_mapping = {
        "id": "payment_id",
        "method": "payment_method",
        "status": "payment_status",
    }
    return shop["payments"].withColumnsRenamed(column_mapping)
