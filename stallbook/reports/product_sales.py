"""Reports that rank products and categories by sales."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, element_at, explode, expr, lit

from stallbook.defaults import AS_OF
from stallbook.functions.dates import before, month_label
from stallbook.functions.money import from_cents
from stallbook.operators.hierarchy import with_lineage
from stallbook.operators.ranking import top_n_with_ties, with_ranks, with_ntile
from stallbook.reports.measures import (
    explode_categories,
    category_names,
    seller_names,
    order_months,
    product_names,
    product_revenue,
    seller_product_sales,
    units_by,
)
from stallbook.sources.scratch import materialize
from stallbook.sources.shop import Shop, Source

# Revenue quartile labels, from highest to lowest.
QUARTILE_LABELS = [
    "Top 25 percent",
    "Upper Mid 25 percent",
    "Lower Mid 25 percent",
    "Bottom 25 percent",
]


def category_product_rank(spark: SparkSession, source: Source) -> DataFrame:
    """Rank sold products by revenue within each of their categories; ties share a rank."""
    shop = Shop.open(spark, source)
    return _format_ranked_products(
        shop, with_ranks(_product_revenue_by_category(shop), ["category_id"], "cents")
    )


def category_top_products(
    spark: SparkSession, source: Source, *, n: int = 5
) -> DataFrame:
    """Find the top ``n`` products by revenue in each category, including ties."""
    shop = Shop.open(spark, source)
    top_products = top_n_with_ties(
        _product_revenue_by_category(shop), ["category_id"], "cents", n
    )
    return _format_ranked_products(shop, top_products)


def _product_revenue_by_category(shop: Shop) -> DataFrame:
    products = shop["products"].selectExpr(
        "id as product_id", "name as product_name", "category_ids"
    )
    return explode_categories(product_revenue(shop).join(products, "product_id"))


def _format_ranked_products(shop: Shop, ranked_products: DataFrame) -> DataFrame:
    return ranked_products.join(category_names(shop), "category_id").select(
        "category_id",
        "product_id",
        "category_name",
        "product_name",
        from_cents("cents").alias("total_revenue"),
        expr("cast(rank as bigint) as revenue_rank"),
    )


def category_top_sellers(
    spark: SparkSession, source: Source, *, n: int = 3
) -> DataFrame:
    """Find the sellers in the top ``n`` dense ranks by revenue in each category.

    Only sellers with a business name are ranked.
    """
    shop = Shop.open(spark, source)
    products = shop["products"].selectExpr("id as product_id", "category_ids")
    sales = seller_product_sales(shop).join(products, "product_id")
    seller_revenue = (
        explode_categories(sales)
        .groupBy("category_id", "seller_id")
        .agg(expr("sum(cents) as cents"))
        .join(seller_names(shop), "seller_id")
    )
    top_sellers = top_n_with_ties(
        seller_revenue, ["category_id"], "cents", n, dense=True
    )
    return top_sellers.join(category_names(shop), "category_id").select(
        "category_id",
        "seller_id",
        "category_name",
        "business_name",
        from_cents("cents").alias("category_revenue"),
        expr("rank as seller_rank"),
    )


def product_revenue_quartiles(spark: SparkSession, source: Source) -> DataFrame:
    """Assign sold products to revenue quartiles, breaking ties by the lowest product id."""
    shop = Shop.open(spark, source)
    revenue = product_revenue(shop).join(product_names(shop, "name"), "product_id")
    return with_ntile(
        revenue, [desc("cents"), "product_id"], len(QUARTILE_LABELS)
    ).select(
        "product_id",
        "name",
        from_cents("cents").alias("total_revenue"),
        expr("tile as revenue_quartile"),
        element_at(lit(QUARTILE_LABELS), col("tile")).alias("quartile_label"),
    )


def product_rank_improvers(
    spark: SparkSession, source: Source, *, as_of: datetime = AS_OF, months: int = 2
) -> DataFrame:
    """Find products whose monthly rank by units sold improved in the last ``months`` months.

    Each product and month has one row per earlier month with a worse rank, consecutive or not.
    """
    shop = Shop.open(spark, source)
    recent_orders = shop["orders"].filter(
        col("created_at") >= before(as_of, months=months)
    )
    monthly_units = units_by(
        shop["order_items"].join(order_months(recent_orders), "order_id"),
        "product_id",
        "month",
    )
    ranked_products = with_ranks(materialize(monthly_units), ["month"], "units")
    # Each product has at most one row per calendar month, which bounds the size of the collected list.
    history_window = (
        Window.partitionBy("product_id")
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranked_products.withColumn(
            "history", expr("collect_list(struct(month, rank))").over(history_window)
        )
        .withColumn(
            "previous", expr("explode(filter(history, past -> past.rank > rank))")
        )
        .join(product_names(shop, "name"), "product_id")
        .select(
            "product_id",
            month_label("month").alias("current_month"),
            month_label("previous.month").alias("previous_month"),
            "name",
            expr("rank as current_rank"),
            expr("previous.rank as previous_rank"),
            expr("previous.rank - rank as rank_improvement"),
        )
    )


def category_revenue_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up product counts and revenue through the category hierarchy, counting a product once per ancestor."""
    shop = Shop.open(spark, source)
    category_tree = with_lineage(
        shop["categories"].select("id", "parent_id", "name"), "id"
    )
    # Products with the same categories have the same ancestors, so only explode distinct category sets.
    category_set_totals = (
        shop["products"]
        .selectExpr(
            "id as product_id", "sort_array(array_distinct(category_ids)) as links"
        )
        .join(product_revenue(shop), "product_id", "left")
        .groupBy("links")
        .agg(expr("count(*) as products"), expr("sum(cents) as cents"))
    )
    subtree_totals = (
        category_set_totals.withColumn("id", explode("links"))
        .join(category_tree, "id")
        .selectExpr("links", "products", "cents", "explode(lineage) as id")
        .distinct()
        .groupBy("id")
        .agg(expr("sum(products) as products"), expr("sum(cents) as cents"))
    )
    return category_tree.join(subtree_totals, "id", "left").select(
        expr("id as category_id"),
        expr("name as category_name"),
        "depth",
        expr("coalesce(products, 0) as product_count"),
        from_cents("coalesce(cents, 0)").alias("total_revenue"),
    )
