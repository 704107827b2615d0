"""Reports on shopping carts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr

from stallbook.defaults import AS_OF
from stallbook.functions.dates import before, timestamp_literal
from stallbook.functions.money import from_cents, line_cents
from stallbook.operators.joins import attach
from stallbook.reports.measures import user_emails, product_names
from stallbook.sources.shop import Shop, Source

CART_KEY = ["cart_id", "product_id"]


def unconverted_cart_items(
    spark: SparkSession, source: Source, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Find cart items whose owner has placed no order since adding them, with their age in days."""
    shop = Shop.open(spark, source)
    orders_by_user = shop["orders"].groupBy(expr("customer_id as user_id"))
    last_orders = orders_by_user.agg(expr("max(created_at) as last_order_at"))
    customers = user_emails(shop, "customer_email", "user_id").join(
        last_orders, "user_id", "left"
    )
    return (
        attach(shop["cart_items"], customers, ["user_id"])
        .filter("(last_order_at >= added_at) is not true")
        .join(product_names(shop), "product_id")
        .select(
            expr("id as cart_item_id"),
            "customer_email",
            "product_name",
            "quantity",
            "added_at",
            datediff(timestamp_literal(as_of), "added_at").alias("cart_age_days"),
        )
    )


def abandoned_cart_view(
    spark: SparkSession, source: Source, *, as_of: datetime = AS_OF, hours: int = 24
) -> DataFrame:
    """List carts created more than ``hours`` hours before ``as_of``, with their item count and value at list price."""
    shop = Shop.open(spark, source)
    cart_columns = ("cart_id", "user_id", "cart_created_at")
    return (
        shop["cart_items"]
        .filter(col("cart_created_at") < before(as_of, hours=hours))
        .join(
            shop["products"].selectExpr("id as product_id", "base_price"), "product_id"
        )
        .groupBy(*cart_columns)
        .agg(
            expr("count(*) as item_count"),
            F.sum(line_cents("base_price")).alias("cents"),
        )
        .join(user_emails(shop, "customer_email", "user_id"), "user_id")
        .select(
            *cart_columns,
            "customer_email",
            "item_count",
            from_cents("cents").alias("total_cart_value"),
            datediff(timestamp_literal(as_of), "cart_created_at").alias(
                "cart_age_days"
            ),
        )
    )


def dedupe_cart_items(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate cart items, keeping the latest row per cart and product; quantities are not summed."""
    return get_latest_cart_items(Shop.open(spark, source)["cart_items"])


def get_latest_cart_items(cart_items: DataFrame) -> DataFrame:
    """Return the latest row per cart and product. A null ``added_at`` sorts oldest, and ties go to the highest id.

    Uses an aggregate rather than a window, so it benefits from map-side aggregation and supports streaming.
    """
    latest_items = cart_items.groupBy(*CART_KEY).agg(
        expr("max(struct(added_at, id, quantity)) as newest")
    )
    return latest_items.selectExpr(
        *CART_KEY, "newest.id as cart_item_id", "newest.quantity", "newest.added_at"
    )
