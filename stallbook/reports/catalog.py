"""Catalog reports on products, categories, coupons and stock."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, desc, expr, substring, when

from stallbook.functions.money import AMOUNT_TYPE, rounded_mean
from stallbook.operators.hierarchy import with_lineage
from stallbook.operators.joins import attach
from stallbook.operators.ranking import top_n_rows
from stallbook.reports.measures import (
    average_stars,
    explode_categories,
    category_names,
    seller_names,
    product_names,
)
from stallbook.sources.shop import Shop, Source

PATH_SEPARATOR = " → "
MAX_PATH_LENGTH = 500


def product_catalog(spark: SparkSession, source: Source) -> DataFrame:
    """List products with their seller, brand and category names, one row per product and category.

    Products missing a brand, a known category or a named seller are excluded.
    """
    shop = Shop.open(spark, source)
    branded_products = shop["products"].filter("brand_name is not null")
    with_seller = branded_products.join(seller_names(shop, "seller_name"), "seller_id")
    return (
        explode_categories(with_seller)
        .join(category_names(shop), "category_id")
        .selectExpr(
            "id as product_id",
            "category_id",
            "name as product_name",
            "base_price",
            "seller_name",
            "brand_name",
            "category_name",
        )
    )


def products_ordered(spark: SparkSession, source: Source) -> DataFrame:
    """List the products that appear on at least one order line."""
    return _products_by_sales(Shop.open(spark, source), "left_semi")


def products_never_ordered(spark: SparkSession, source: Source) -> DataFrame:
    """List the products that do not appear on any order line."""
    return _products_by_sales(Shop.open(spark, source), "left_anti")


def _products_by_sales(shop: Shop, join_type: str) -> DataFrame:
    ordered_product_ids = shop["order_items"].selectExpr("product_id as id").distinct()
    return (
        shop["products"]
        .select("id", "name", "base_price", "status")
        .join(ordered_product_ids, "id", join_type)
    )


def products_above_category_avg(spark: SparkSession, source: Source) -> DataFrame:
    """Find products priced above the unrounded average of a category they are directly linked to."""
    shop = Shop.open(spark, source)
    priced_products = explode_categories(
        shop["products"].filter("base_price is not null")
    )
    category_averages = (
        priced_products.groupBy("category_id")
        .agg(expr("sum(base_price) as price_sum"), expr("count(*) as products"))
        .withColumn(
            "category_avg_price",
            rounded_mean(col("price_sum"), col("products"), AMOUNT_TYPE),
        )
        .join(category_names(shop), "category_id")
    )
    return (
        attach(priced_products, category_averages, ["category_id"])
        .filter("base_price * products > price_sum")
        .select(
            "id",
            "category_id",
            "name",
            "base_price",
            "category_name",
            "category_avg_price",
        )
    )


def top_priced_per_seller(
    spark: SparkSession, source: Source, *, n: int = 3
) -> DataFrame:
    """Find each named seller's ``n`` most expensive products; ties go to the lowest product id."""
    shop = Shop.open(spark, source)
    top_products = top_n_rows(
        shop["products"], ["seller_id"], [desc("base_price"), "id"], n
    )
    return top_products.join(seller_names(shop, "seller_name"), "seller_id").selectExpr(
        "seller_id",
        "rank as price_rank",
        "seller_name",
        "id as product_id",
        "name as product_name",
        "base_price",
    )


def product_rating_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return each product's review count, rating count and average rating."""
    shop = Shop.open(spark, source)
    feedback_stats = (
        shop["feedback"]
        .groupBy(expr("product_id as id"))
        .agg(
            expr("count_if(kind = 'review') as total_reviews"),
            expr("count_if(kind = 'rating') as total_ratings"),
            average_stars("if(kind = 'rating', stars, null)").alias("avg_rating"),
        )
    )
    products = shop["products"].select("id", "name", "base_price")
    return products.join(feedback_stats, "id", "left").fillna(
        0, ["total_reviews", "total_ratings"]
    )


def category_paths(
    spark: SparkSession,
    source: Source,
    *,
    separator: str = PATH_SEPARATOR,
    max_length: int = MAX_PATH_LENGTH
) -> DataFrame:
    """Return the depth and full path of each category reachable from a root.

    Paths are truncated to ``max_length`` characters. The path is null if the category or any ancestor has a null name.
    """
    categories = Shop.open(spark, source)["categories"].select(
        "id", "parent_id", "name"
    )
    path = substring(array_join("lineage", separator), 1, max_length)
    has_all_names = expr("forall(lineage, name -> name is not null)")
    tree = with_lineage(categories, "name")
    return tree.select(
        "id", "name", "depth", when(has_all_names, path).alias("full_path")
    )


def unused_coupons(spark: SparkSession, source: Source) -> DataFrame:
    """List the coupons that no order has used, regardless of their ``used_count``."""
    shop = Shop.open(spark, source)
    used_coupon_ids = (
        shop["coupon_usage" if shop.is_normalized else "orders"]
        .selectExpr("coupon_id as id")
        .distinct()
    )
    unused = shop["coupons"].join(used_coupon_ids, "id", "left_anti")
    return unused.select(
        "id", "code", "type", "discount_value", "max_uses", "used_count", "expires_at"
    )


def low_stock_view(spark: SparkSession, source: Source) -> DataFrame:
    """List stock that is below its reorder threshold, with the warehouse and the shortfall."""
    shop = Shop.open(spark, source)
    low_stock = shop["inventory"].filter("quantity_available < reorder_threshold")
    return low_stock.join(product_names(shop), "product_id").selectExpr(
        "product_id",
        "warehouse_id",
        "product_name",
        "warehouse_name",
        "warehouse_location",
        "quantity_available",
        "reorder_threshold",
        "cast(reorder_threshold as bigint) - quantity_available as units_below_threshold",
    )
