"""Time series reports: monthly revenue for sellers with a business name, and daily shop-wide totals.

Every window runs over rows already aggregated by calendar month or day, so its size does not
depend on sales volume. Periods without sales have no row and are skipped rather than gap-filled.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lag

from stallbook.functions.money import cents, from_cents, percentage, rounded_mean
from stallbook.operators.ranking import top_n_with_ties
from stallbook.reports.measures import seller_names, seller_month_revenue, shared
from stallbook.sources.shop import Shop, Source

_SELLER_MONTH_COLUMNS = ("seller_id", "order_month", "business_name")


def monthly_revenue_view(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue per seller and month, including orders of any status."""
    return _select_amounts(_load_seller_trends(spark, source), monthly_revenue="cents")


def seller_running_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each seller's running total of monthly revenue."""
    return _select_amounts(
        _load_seller_trends(spark, source),
        monthly_revenue="cents",
        running_total="so_far",
    )


def seller_revenue_change(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each seller's change in revenue from the previous month with sales."""
    return _select_amounts(
        _load_seller_trends(spark, source),
        monthly_revenue="cents",
        prev_month_revenue="previous",
        revenue_change="cents - previous",
    )


def seller_revenue_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each seller's percentage growth over the previous month with sales; null if its revenue was 0."""
    return _load_seller_trends(spark, source).select(
        *_SELLER_MONTH_COLUMNS,
        from_cents("cents").alias("monthly_revenue"),
        percentage("cents - previous", "previous").alias("growth_percentage"),
    )


def seller_revenue_drops(spark: SparkSession, source: Source) -> DataFrame:
    """Find every month in which a seller's revenue was lower than in the previous month with sales."""
    revenue_drops = _load_seller_trends(spark, source).filter("cents < previous")
    return _select_amounts(
        revenue_drops,
        this_month="cents",
        last_month="previous",
        change="cents - previous",
    )


def seller_best_month(spark: SparkSession, source: Source) -> DataFrame:
    """Find each seller's highest-revenue month, including ties."""
    return top_n_with_ties(
        _load_seller_trends(spark, source), ["seller_id"], "cents", 1, small_groups=True
    ).select(
        *_SELLER_MONTH_COLUMNS,
        from_cents("cents").alias("monthly_revenue"),
        F.expr("rank as month_rank"),
    )


def rolling_daily_revenue(
    spark: SparkSession, source: Source, *, days: int = 7
) -> DataFrame:
    """Compute the rolling average of daily order totals over the last ``days`` days that had orders."""
    window = Window.orderBy("order_date").rowsBetween(1 - days, Window.currentRow)
    rolling_avg = rounded_mean(
        F.sum("daily_revenue").over(window), count("daily_revenue").over(window)
    )
    daily = _aggregate_daily_orders(spark, source).select(
        "order_date", from_cents("cents").alias("daily_revenue")
    )
    return daily.withColumn("rolling_7day_avg", rolling_avg)


def cumulative_daily_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Compute daily order counts and their running total."""
    daily = _aggregate_daily_orders(spark, source).select("order_date", "daily_orders")
    return daily.withColumn(
        "cumulative_orders", F.sum("daily_orders").over(Window.orderBy("order_date"))
    )


@shared
def seller_trends(shop: Shop) -> DataFrame:
    """Return monthly seller revenue in ``cents``, with its lagged value (``previous``) and running total (``so_far``)."""
    window = Window.partitionBy("seller_id").orderBy("order_month")
    revenue = seller_month_revenue(shop).join(seller_names(shop), "seller_id")
    return revenue.withColumns(
        {"previous": lag("cents").over(window), "so_far": F.sum("cents").over(window)}
    )


def _load_seller_trends(spark: SparkSession, source: Source) -> DataFrame:
    return seller_trends(Shop.open(spark, source))


def _select_amounts(df: DataFrame, **cents_exprs: str) -> DataFrame:
    return df.select(
        *_SELLER_MONTH_COLUMNS,
        *(from_cents(expr).alias(name) for name, expr in cents_exprs.items()),
    )


def _aggregate_daily_orders(spark: SparkSession, source: Source) -> DataFrame:
    orders_by_day = Shop.open(spark, source)["orders"].groupBy(
        F.expr("cast(created_at as date) as order_date")
    )
    return orders_by_day.agg(
        F.expr("count(*) as daily_orders"), F.sum(cents("total_amount")).alias("cents")
    )
