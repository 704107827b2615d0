"""Seller comparison reports. Only sellers with a business name appear in the output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from stallbook.functions.money import AMOUNT_TYPE, from_cents, percentage
from stallbook.operators.joins import attach
from stallbook.operators.ranking import top_n_with_ties, with_ranks
from stallbook.reports.measures import (
    seller_names,
    product_names,
    filter_ratings,
    revenue_by,
    seller_product_sales,
    seller_sales,
)
from stallbook.sources.scratch import materialize
from stallbook.sources.shop import Shop, Source


def seller_product_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count the products listed by each current seller, including sellers with none."""
    shop = Shop.open(spark, source)
    product_counts = (
        shop["products"].groupBy("seller_id").agg(expr("count(*) as total_products"))
    )
    return (
        shop["users"]
        .filter("role = 'seller' and business_name is not null")
        .selectExpr("id as seller_id", "business_name", "email as seller_email")
        .join(product_counts, "seller_id", "left")
        .fillna(0, ["total_products"])
    )


def seller_best_products(spark: SparkSession, source: Source) -> DataFrame:
    """Find each seller's best-selling product by units sold, including ties.

    A top product that was deleted from the catalog is omitted, with no fallback to the next-ranked product.
    """
    shop = Shop.open(spark, source)
    sales = seller_product_sales(shop).filter("seller_id is not null").drop("cents")
    top_products = top_n_with_ties(sales, ["seller_id"], "units", 1).join(
        seller_names(shop, "seller_name"), "seller_id"
    )
    # A plain join would push a null filter down into only one of the plan branches that use the totals,
    # causing the order lines to be scanned twice.
    return (
        attach(
            top_products, product_names(shop, "best_selling_product"), ["product_id"]
        )
        .withColumnRenamed("units", "total_qty_sold")
        .select(
            "seller_id",
            "product_id",
            "seller_name",
            "best_selling_product",
            "total_qty_sold",
        )
    )


def sellers_above_avg_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Find sellers whose revenue from delivered orders is above the platform average.

    The average includes sellers without a business name, and counts lines with a null seller as one extra seller.
    """
    shop = Shop.open(spark, source)
    delivered_sales = seller_sales(shop).filter("is_delivered")
    revenue = materialize(
        delivered_sales.groupBy("seller_id").agg(expr("sum(cents) as cents"))
    )
    # The platform total can overflow the amount type, so keep it as whole cents in a wide decimal until the division.
    total_expr = "sum(cast(cents as decimal(24,0)))"
    platform_totals = revenue.selectExpr(
        f"struct({total_expr} as cents, count(cents) as sellers)"
    ).scalar()
    mean_expr = "(2 * platform.cents + if(platform.cents < 0, -1, 1) * platform.sellers) div (2 * platform.sellers)"
    return (
        revenue.join(seller_names(shop), "seller_id")
        .withColumn("platform", platform_totals)
        .filter("cast(cents as decimal(19,0)) * platform.sellers > platform.cents")
        .select(
            "seller_id",
            "business_name",
            from_cents("cents").alias("total_revenue"),
            from_cents(mean_expr).alias("platform_avg"),
        )
    )


def one_star_sellers(
    spark: SparkSession, source: Source, *, stars: int = 1
) -> DataFrame:
    """List sellers and the names of their products that received a rating of ``stars``."""
    shop = Shop.open(spark, source)
    ratings = (
        filter_ratings(shop["feedback"])
        .filter(f"stars = {stars:d}")
        .select("product_id", "stars")
        .distinct()
    )
    products = shop["products"].selectExpr("id as product_id", "seller_id", "name")
    sellers = (
        shop["users"]
        .filter("business_name is not null")
        .withColumnRenamed("id", "seller_id")
    )
    return (
        ratings.join(products, "product_id")
        .join(sellers, "seller_id")
        .selectExpr(
            "business_name as seller_name",
            "email as seller_email",
            "name as product_with_1star",
            "stars",
        )
        .distinct()
    )


def sellers_by_unique_customers(
    spark: SparkSession, source: Source, *, n: int = 10
) -> DataFrame:
    """Rank the top ``n`` sellers by distinct customer count, including ties.

    Sellers without a business name and the null ``seller_id`` group are ranked but excluded from the output.
    """
    shop = Shop.open(spark, source)
    customer_counts = materialize(
        seller_sales(shop)
        .groupBy("seller_id")
        .agg(expr("count(distinct customer_id) as unique_customers"))
    )
    return (
        top_n_with_ties(customer_counts, [], "unique_customers", n)
        .join(seller_names(shop), "seller_id")
        .selectExpr(
            "seller_id",
            "cast(rank as bigint) as customer_rank",
            "business_name",
            "unique_customers",
        )
    )


def seller_revenue_percentile(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each seller's percentile rank: the percentage of other sellers with lower revenue.

    Only sellers with sales and a business name are ranked.
    """
    shop = Shop.open(spark, source)
    revenue = revenue_by(shop["order_items"], "seller_id").join(
        seller_names(shop), "seller_id"
    )
    return with_ranks(revenue, [], "cents", descending=False).select(
        "seller_id",
        "business_name",
        from_cents("cents").alias("total_revenue"),
        percentage("rank - 1", "greatest(group_size - 1, 1)")
        .cast(AMOUNT_TYPE)
        .alias("percentile_rank"),
    )
