"""Customer reports: purchase activity, order frequency and spend."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc

from stallbook.defaults import AS_OF
from stallbook.functions.dates import before, month_start
from stallbook.functions.money import TOTAL_TYPE, cents, from_cents, safe_divide
from stallbook.operators.joins import union_by_name
from stallbook.operators.ordered import OrderedGroups, latest
from stallbook.operators.ranking import with_ranks
from stallbook.reports.measures import (
    buyer_spend,
    delivered_orders,
    user_emails,
    filter_ratings,
    shared,
    with_refunds,
)
from stallbook.sources.shop import Shop, Source


def customers_without_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Find customers who have never placed an order of any status."""
    shop = Shop.open(spark, source)
    buyers = shop["orders"].select("customer_id").distinct()
    return _select_customers(shop, "created_at").join(
        buyers, "customer_id", "left_anti"
    )


def monthly_active_customers(
    spark: SparkSession, source: Source, *, as_of: datetime = AS_OF, months: int = 6
) -> DataFrame:
    """Find customers who ordered in exactly ``months`` distinct calendar months of the lookback period.

    The period starts ``months`` months before ``as_of``, so it overlaps ``months + 1`` calendar months.
    Customers who ordered in all of them are excluded.
    """
    shop = Shop.open(spark, source)
    active_customers = (
        shop["orders"]
        .filter(col("created_at") >= before(as_of, months=months))
        .groupBy("customer_id")
        .agg(count_distinct(month_start("created_at")).alias("months_active"))
        .filter(f"months_active = {months:d}")
    )
    return _select_customers(shop).join(active_customers, "customer_id")


def repeat_customers(
    spark: SparkSession, source: Source, *, more_than: int = 5
) -> DataFrame:
    """Find users with more than ``more_than`` delivered orders."""
    shop = Shop.open(spark, source)
    order_counts = (
        delivered_orders(shop)
        .groupBy("customer_id")
        .agg(F.expr("count(*) as completed_orders"))
    )
    return user_emails(shop).join(
        order_counts.filter(f"completed_orders > {more_than:d}"), "customer_id"
    )


@shared
def customer_histories(shop: Shop) -> DataFrame:
    """Enrich each order with its customer's email and order history.

    Adds the order's sequence number, the next, first and latest order dates, and the order count.
    Orders without a matching user are excluded.
    """
    orders = shop["orders"].select(
        "id", "customer_id", "status", "total_amount", "created_at"
    )
    history = (
        OrderedGroups.of(orders, ["customer_id"], [desc("created_at"), desc("id")])
        .with_row_number("from_last")
        .with_preceding(next_order_date=latest("created_at"))
        .with_totals(all_orders=F.expr("count(1)"), **_order_span_aggregations())
        .with_columns(order_sequence="all_orders - from_last + 1")
    )
    return _with_emails(shop, history).drop("all_orders", "from_last")


def customer_order_sequence(spark: SparkSession, source: Source) -> DataFrame:
    """Number each customer's orders chronologically and label the first order."""
    return customer_histories(Shop.open(spark, source)).selectExpr(
        "id as order_id",
        "customer_id",
        "email",
        "total_amount",
        "created_at",
        "order_sequence",
        "if(order_sequence = 1, 'First Order', 'Subsequent Order') as order_label",
    )


def customer_order_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the number of calendar days between each order and the same customer's next order."""
    return customer_histories(Shop.open(spark, source)).selectExpr(
        "id as order_id",
        "customer_id",
        "email",
        "created_at as this_order_date",
        "next_order_date",
        "datediff(next_order_date, created_at) as days_until_next_order",
    )


def customer_order_span(
    spark: SparkSession, source: Source, *, distinct: bool = False
) -> DataFrame:
    """Add the customer's first and latest order timestamps and order count to every order.

    If ``distinct`` is true, return one row per customer instead, without ``order_id``.
    """
    shop = Shop.open(spark, source)
    if distinct:
        spans = (
            shop["orders"]
            .groupBy("customer_id")
            .agg(
                *(expr.alias(name) for name, expr in _order_span_aggregations().items())
            )
        )
        return user_emails(shop).join(spans, "customer_id")
    return customer_histories(shop).selectExpr(
        "id as order_id", "customer_id", "email", *_order_span_aggregations()
    )


def _order_span_aggregations() -> dict[str, Column]:
    return {
        "first_order_date": F.min("created_at"),
        "latest_order_date": F.max("created_at"),
        "total_orders": count("created_at"),
    }


def customer_spend_rank(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all buyers by lifetime spend on delivered orders, using a dense rank."""
    shop = Shop.open(spark, source)
    return with_ranks(buyer_spend(shop), [], "cents").select(
        "customer_id",
        "email",
        from_cents("cents").alias("lifetime_spend"),
        F.expr("dense_rank as spend_rank"),
    )


def customer_aov_vs_platform(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each buyer's average order value (AOV) on delivered orders with the unweighted mean across buyers."""
    shop = Shop.open(spark, source)
    buyers = buyer_spend(shop).withColumn(
        "own", safe_divide(from_cents("cents"), col("priced"))
    )
    platform_aov = buyers.selectExpr("try_divide(sum(own), count(own))").scalar()
    return buyers.withColumn("platform", platform_aov).select(
        "customer_id",
        "email",
        _round_mean("own").alias("customer_avg_order_value"),
        _round_mean("platform").alias("platform_avg_order_value"),
        _round_mean("own - platform").alias("difference"),
    )


def _round_mean(mean_expr: str) -> Column:
    # Means have 20 decimal places. Round to 16 first so that precision loss from repeating decimals
    # (e.g. sums of thirds) does not make an exact half cent round the wrong way.
    return F.expr(f"cast(round(round({mean_expr}, 16), 2) as {TOTAL_TYPE})")


def customer_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Build one profile per customer from orders, spend, returns, refunds and ratings.

    The four sources are unioned and aggregated once, since join fan-out would inflate the totals.
    """
    shop = Shop.open(spark, source)
    returns = shop["returns"].selectExpr("id as return_id", "customer_id", "refunds")
    activity = union_by_name(
        [
            shop["orders"].select(
                "customer_id", "created_at", "status", "total_amount"
            ),
            returns.select("customer_id", "return_id"),
            with_refunds(shop, returns).select("customer_id", "refund_amount"),
            filter_ratings(shop["feedback"]).selectExpr(
                "customer_id", "id as rating_id"
            ),
        ]
    )
    totals = activity.groupBy("customer_id").agg(
        F.expr("count(created_at) as total_orders"),
        F.expr("min(created_at) as first_order_date"),
        F.expr("max(created_at) as latest_order_date"),
        F.expr("count_if(status = 'delivered') as completed_orders"),
        F.sum(cents("if(status = 'delivered', total_amount, null)")).alias("spent"),
        F.expr("count(return_id) as total_returns"),
        F.sum(cents("refund_amount")).alias("refunded"),
        F.expr("count(rating_id) as total_ratings"),
    )
    profiles = _select_customers(shop).join(totals, "customer_id", "left").fillna(0)
    return profiles.select(
        "customer_id",
        "email",
        "total_orders",
        "first_order_date",
        "latest_order_date",
        "completed_orders",
        from_cents("spent").alias("lifetime_spend"),
        "total_returns",
        from_cents("refunded").alias("refunded_amount"),
        "total_ratings",
    )


def _select_customers(shop: Shop, *columns: str) -> DataFrame:
    return (
        shop["users"]
        .filter("role = 'customer'")
        .selectExpr("id as customer_id", "email", *columns)
    )


def _with_emails(shop: Shop, history: OrderedGroups) -> DataFrame:
    # Join before the hot-key and regular rows are unioned to reuse the window's partitioning.
    users = user_emails(shop)
    return history.transform(lambda orders: orders.join(users, "customer_id")).rows
