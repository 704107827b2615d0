"""Lookups and aggregates that several reports share.

Revenue always means price times quantity over order lines, credited to the seller of the line. It
differs from an order's ``total_amount``, which is what the customer was charged.
"""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from stallbook.functions.dates import month_label, month_start
from stallbook.functions.money import RATING_TYPE, cents, line_cents, rounded_mean
from stallbook.sources.shop import Shop

Measure = Callable[[Shop], DataFrame]


def shared(measure: Measure) -> Measure:
    """Let a measure be read from the shop's frame of its name, if a suite has computed it already."""

    @wraps(measure)
    def read_or_compute(shop: Shop) -> DataFrame:
        return (
            shop.frames[measure.__name__]
            if measure.__name__ in shop.frames
            else measure(shop)
        )

    return read_or_compute


@shared
def business_names(shop: Shop) -> DataFrame:
    """``seller_id`` and ``business_name`` of every user who has one."""
    return (
        shop["users"]
        .filter("business_name is not null")
        .selectExpr("id as seller_id", "business_name")
    )


def seller_names(shop: Shop, name: str = "business_name") -> DataFrame:
    """``business_names``, with the name called ``name``."""
    return business_names(shop).withColumnRenamed("business_name", name)


def user_emails(shop: Shop, name: str = "email", key: str = "customer_id") -> DataFrame:
    """Every user's id and email, called ``key`` and ``name``."""
    return shop["users"].selectExpr(f"id as {key}", f"email as {name}")


def product_names(shop: Shop, name: str = "product_name") -> DataFrame:
    """``product_id`` and the name, called ``name``, of every product."""
    return shop["products"].selectExpr("id as product_id", f"name as {name}")


def category_names(shop: Shop) -> DataFrame:
    """``category_id`` and ``category_name`` of every category."""
    return shop["categories"].selectExpr("id as category_id", "name as category_name")


def explode_categories(products: DataFrame) -> DataFrame:
    """Each row once per distinct entry of its ``category_ids``, given as ``category_id``."""
    entries = expr("explode(array_distinct(category_ids))")
    return (
        products.withColumn("category_id", entries)
        .drop("category_ids")
        .filter("category_id is not null")
    )


def delivered_orders(shop: Shop) -> DataFrame:
    """The orders whose status is exactly ``delivered``."""
    return shop["orders"].filter("status = 'delivered'")


def delivered_spend(shop: Shop) -> DataFrame:
    """Per ``customer_id``: ``cents`` charged for delivered orders, and how many of them were ``priced``."""
    return (
        delivered_orders(shop)
        .groupBy("customer_id")
        .agg(
            F.sum(cents("total_amount")).alias("cents"),
            count("total_amount").alias("priced"),
        )
    )


@shared
def buyer_spend(shop: Shop) -> DataFrame:
    """``delivered_spend`` of the buyers who are known users, with their ``email``."""
    return delivered_spend(shop).join(user_emails(shop), "customer_id")


def revenue_by(lines: DataFrame, *keys: str) -> DataFrame:
    """Revenue in ``cents`` per key; null where no line has both a price and a quantity."""
    return lines.groupBy(*keys).agg(F.sum(line_cents()).alias("cents"))


def units_by(lines: DataFrame, *keys: str) -> DataFrame:
    """The ``units`` sold per key; null where no line has a quantity."""
    return lines.groupBy(*keys).agg(F.sum("quantity").alias("units"))


def order_months(orders: DataFrame) -> DataFrame:
    """``order_id``, ``customer_id`` and the first day of the order's ``month``."""
    return orders.select(
        expr("id as order_id"), "customer_id", month_start("created_at").alias("month")
    )


@shared
def seller_sales(shop: Shop) -> DataFrame:
    """Per line of a known order: ``seller_id``, ``cents``, and the order's ``customer_id``, ``month`` and status."""
    lines = shop["order_items"].select(
        "order_id", "seller_id", line_cents().alias("cents")
    )
    facts = (
        "customer_id",
        month_start("created_at").alias("month"),
        expr("status = 'delivered' as is_delivered"),
    )
    return lines.join(
        shop["orders"].select(expr("id as order_id"), *facts), "order_id"
    ).drop("order_id")


def monthly_sales(dated_lines: DataFrame) -> DataFrame:
    """``seller_month_revenue`` of lines that already have the ``month`` of their order."""
    return _format_seller_month_revenue(dated_lines.withColumn("cents", line_cents()))


@shared
def seller_month_revenue(shop: Shop) -> DataFrame:
    """Revenue in ``cents`` per ``seller_id`` and ``order_month``. Months without sales have no row."""
    return _format_seller_month_revenue(seller_sales(shop))


def _format_seller_month_revenue(sales: DataFrame) -> DataFrame:
    revenue = (
        sales.filter("seller_id is not null")
        .groupBy("seller_id", "month")
        .agg(expr("sum(cents) as cents"))
    )
    return revenue.select(
        "seller_id", month_label("month").alias("order_month"), "cents"
    )


@shared
def product_revenue(shop: Shop) -> DataFrame:
    """Revenue in ``cents`` per ``product_id`` sold."""
    return revenue_by(shop["order_items"], "product_id")


@shared
def seller_product_sales(shop: Shop) -> DataFrame:
    """The ``units`` sold and their revenue in ``cents``, per ``seller_id`` and ``product_id``."""
    totals = (F.sum("quantity").alias("units"), F.sum(line_cents()).alias("cents"))
    return shop["order_items"].groupBy("seller_id", "product_id").agg(*totals)


def filter_ratings(feedback: DataFrame) -> DataFrame:
    """The star ratings among the feedback, whatever their moderation status."""
    return feedback.filter("kind = 'rating'")


def average_stars(stars: str = "stars") -> Column:
    """The aggregate mean of the non-null stars, to two places."""
    return rounded_mean(expr(f"sum({stars})"), expr(f"count({stars})"), RATING_TYPE)


def rating_totals(ratings: DataFrame) -> DataFrame:
    """``avg_rating`` and ``total_ratings`` per ``product_id``; works on streams too."""
    return ratings.groupBy("product_id").agg(
        average_stars().alias("avg_rating"), expr("count(*) as total_ratings")
    )


def with_refunds(shop: Shop, returns: DataFrame) -> DataFrame:
    """Each return once per refund, with ``refund_amount`` and ``refund_method``; nulls if it has none.

    ``returns`` needs ``return_id`` and ``refunds``. Refunds that jobs have paid since the export count.
    """
    entries = expr("explode_outer(array_compact(refunds))")
    if shop.has_changed("refunds"):
        paid = shop["refunds"].selectExpr(
            "return_id", "struct(amount, method) as refund"
        )
        if not shop.is_normalized:
            paid = paid.union(
                shop["returns"]
                .select("id", entries.alias("refund"))
                .filter("refund is not null")
            )
        refunded = returns.join(paid, "return_id", "left")
    else:
        refunded = returns.withColumn("refund", entries)
    fields = ("refund.amount as refund_amount", "refund.method as refund_method")
    return refunded.selectExpr("*", *fields).drop("refunds", "refund")
