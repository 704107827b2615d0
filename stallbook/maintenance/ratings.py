"""Incrementally refresh each product's average rating."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from stallbook.defaults import NEW_RATINGS_SINCE
from stallbook.functions.dates import timestamp_literal
from stallbook.functions.money import RATING_TYPE
from stallbook.operators.joins import attach
from stallbook.reports.measures import average_stars, filter_ratings
from stallbook.sources.changes import Upsert, plan_partitioned_copy
from stallbook.sources.scratch import materialize
from stallbook.sources.shop import Shop, Source


def with_default_rating(products_df: DataFrame) -> DataFrame:
    """Add an ``avg_rating`` column initialised to zero."""
    return products_df.withColumn("avg_rating", expr(f"cast(0 as {RATING_TYPE})"))


def refresh_product_ratings(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    since: datetime = NEW_RATINGS_SINCE,
) -> DataFrame:
    """Recompute ``avg_rating`` only for products rated at or after ``since``.

    The average covers each product's full rating history. Other products keep their stored value, which
    defaults to 0.00. Returns every product's rating and whether it was refreshed.
    """
    shop = Shop.for_update(spark, source, output)
    if "avg_rating" not in shop["products"].columns:
        shop.commit(
            plan_partitioned_copy("products", with_default_rating(shop["products"]))
        )
    ratings_df = filter_ratings(shop["feedback"])
    affected_products_df = (
        ratings_df.filter(col("created_at") >= timestamp_literal(since))
        .select("product_id")
        .distinct()
    )
    avg_ratings_df = materialize(
        attach(ratings_df, affected_products_df, ["product_id"], "left_semi")
        .groupBy(expr("product_id as id"))
        .agg(average_stars().alias("avg_rating"), lit(True).alias("refreshed"))
    )
    shop.commit(
        [
            Upsert(
                "products",
                shop["products"].drop("avg_rating").join(avg_ratings_df, "id"),
            )
        ]
    )
    return (
        shop["products"]
        .join(avg_ratings_df.drop("avg_rating"), "id", "left")
        .selectExpr("id as product_id", "refreshed is true as refreshed", "avg_rating")
    )
