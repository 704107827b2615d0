"""The seller dashboard and its two upstream summary tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr

from stallbook.functions.money import (
    RATING_TYPE,
    cents,
    from_cents,
    line_cents,
    rounded_mean,
)
from stallbook.operators.joins import attach
from stallbook.operators.ranking import top_n_rows
from stallbook.reports.measures import (
    seller_names,
    product_names,
    rating_totals,
    filter_ratings,
    units_by,
)
from stallbook.sources.changes import Replace
from stallbook.sources.shop import Shop, Source
from stallbook.sources.store import Store


def product_avg_ratings(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write a snapshot of the average rating and rating count of every rated product."""
    return _write_snapshot(
        Store(spark, output),
        "product_avg_ratings",
        product_ratings(Shop.open(spark, source)),
    )


def top_products_per_seller(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write a snapshot of each seller's single top product by units sold."""
    return _write_snapshot(
        Store(spark, output),
        "top_products_per_seller",
        top_products(Shop.open(spark, source)),
    )


def seller_dashboard_view(spark: SparkSession, source: Source) -> DataFrame:
    """Return the order count, revenue, rating and top product of each seller with a business name."""
    shop = Shop.open(spark, source)
    return seller_dashboard(shop, product_ratings(shop), top_products(shop))


def product_ratings(shop: Shop) -> DataFrame:
    """Return ``avg_rating`` and ``total_ratings`` per ``product_id``, including deleted products."""
    return rating_totals(filter_ratings(shop["feedback"]))


def top_products(shop: Shop) -> DataFrame:
    """Return each seller's top product by units sold, as ``seller_id``, ``product_id`` and ``top_product``.

    Only products in the catalog are considered. Ties are broken by the lowest product id.
    """
    units_sold = units_by(shop["order_items"], "seller_id", "product_id")
    catalog_sales = units_sold.join(product_names(shop, "top_product"), "product_id")
    top_per_seller = top_n_rows(
        catalog_sales, ["seller_id"], [desc("units"), "product_id"], 1
    )
    return top_per_seller.select("seller_id", "product_id", "top_product")


def seller_dashboard(
    shop: Shop, ratings: DataFrame, top_per_seller: DataFrame
) -> DataFrame:
    """Build the dashboard from the given summary tables, either recomputed or read from snapshots.

    A seller's rating is the mean of its products' ratings, weighted by the number of order lines.
    """
    scaled_ratings = ratings.select(
        "product_id", cents("avg_rating").alias("hundredths")
    )
    totals = (
        attach(shop["order_items"], scaled_ratings, ["product_id"], "left")
        .select("order_id", "seller_id", "hundredths", line_cents().alias("cents"))
        .join(shop["orders"].selectExpr("id as order_id"), "order_id")
        .groupBy("seller_id")
        .agg(
            expr("count(distinct order_id) as total_orders"),
            expr("sum(cents) as cents"),
            expr("sum(hundredths) as hundredths"),
            expr("count(hundredths) as rated_lines"),
        )
    )
    return (
        totals.join(seller_names(shop, "seller_name"), "seller_id")
        .join(top_per_seller, "seller_id", "left")
        .select(
            "seller_id",
            "seller_name",
            "total_orders",
            from_cents("cents").alias("total_revenue"),
            rounded_mean(
                from_cents("hundredths"), col("rated_lines"), RATING_TYPE
            ).alias("avg_rating"),
            expr("top_product as top_product_by_units"),
        )
    )


def _write_snapshot(store: Store, table: str, df: DataFrame) -> DataFrame:
    store.commit([Replace(table, df)])
    return store.read(table)
