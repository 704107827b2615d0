"""Split the export into normalised tables and validate orders."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, format_string

from stallbook.maintenance.ratings import with_default_rating
from stallbook.reports.measures import explode_categories, filter_ratings
from stallbook.sources.schemas import ORDER_STATUSES, STOCK_KEY
from stallbook.sources.shop import Shop

QUARANTINE = "orders_quarantine"
DEFAULT_STATUS = "pending"

# Primary keys of the tables that are not keyed by ``id``.
_KEYS = {
    "inventory": STOCK_KEY,
    "seller_profiles": ["user_id"],
    "customer_profiles": ["user_id"],
    "product_categories": ["product_id", "category_id"],
    "coupon_usage": ["order_id"],
    "payment_transactions": ["payment_id", "position"],
    "refunds": ["return_id", "position"],
}


def get_primary_key(table: str) -> list[str]:
    """Return the primary key columns of a normalised table."""
    return _KEYS.get(table, ["id"])


def with_default_status(orders_df: DataFrame) -> DataFrame:
    """Fill null order statuses with ``DEFAULT_STATUS``."""
    return orders_df.fillna(DEFAULT_STATUS, ["status"])


def split_by_status_validity(orders_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split orders into valid rows (known or null status) and rejected rows with a ``reason`` column."""
    is_unknown_status = f"status not in {ORDER_STATUSES}"
    rejected_df = orders_df.filter(is_unknown_status).withColumn(
        "reason", format_string("unknown status '%s'", "status")
    )
    return orders_df.filter(f"({is_unknown_status}) is not true"), rejected_df


def coupon_usage(orders_df: DataFrame) -> DataFrame:
    """Return one row per order that used a coupon."""
    return orders_df.filter("coupon_id is not null").selectExpr(
        "coupon_id", "customer_id", "id as order_id"
    )


def normalize_tables(shop: Shop) -> dict[str, DataFrame]:
    """Return the 21 normalised tables and the order quarantine table, keyed by name."""
    # Hashing the name keeps brand ids stable across loads without looking up previously assigned ids.
    products_df = shop["products"].withColumn(
        "brand_id", expr("nvl2(brand_name, xxhash64(brand_name), null)")
    )
    users_df = shop["users"]
    inventory_df = shop["inventory"]
    payments_df = shop["payments"]
    feedback_df = shop["feedback"]
    returns_df = shop["returns"]
    cart_items_df = shop["cart_items"]
    orders_df, rejected_df = split_by_status_validity(
        with_default_status(shop["orders"].drop("coupon_id"))
    )
    feedback_columns = ("id", "product_id", "customer_id", "created_at")
    return {
        "users": users_df.select("id", "email", "role", "created_at"),
        "seller_profiles": users_df.filter("business_name is not null").selectExpr(
            "id as user_id", "business_name", "commission_rate", "is_verified"
        ),
        "customer_profiles": users_df.filter("loyalty_points is not null").selectExpr(
            "id as user_id", "loyalty_points"
        ),
        "categories": shop["categories"],
        "brands": products_df.selectExpr("brand_id as id", "brand_name as name")
        .dropna()
        .distinct(),
        "products": with_default_rating(products_df.drop("brand_name", "category_ids")),
        "product_categories": explode_categories(
            products_df.selectExpr("id as product_id", "category_ids")
        ),
        "warehouses": _extract_parent_rows(
            inventory_df,
            "warehouse_id",
            "product_id",
            name="warehouse_name",
            location="warehouse_location",
        ),
        "inventory": inventory_df.drop("warehouse_name", "warehouse_location"),
        "coupons": shop["coupons"],
        "orders": orders_df,
        QUARANTINE: rejected_df,
        "coupon_usage": coupon_usage(shop["orders"]),
        "order_items": shop["order_items"],
        "payments": payments_df.drop("attempts"),
        "payment_transactions": _explode_child_rows(
            payments_df, "payment_id", "attempts"
        ),
        "ratings": filter_ratings(feedback_df).select(
            *feedback_columns, "stars", "moderation_status"
        ),
        "reviews": feedback_df.filter("kind = 'review'").select(
            *feedback_columns, "title", "body", "is_verified_purchase", "helpful_votes"
        ),
        "returns": returns_df.drop("refunds"),
        "refunds": _explode_child_rows(returns_df, "return_id", "refunds").selectExpr(
            "*", "cast(null as bigint) as payment_id"
        ),
        "cart": _extract_parent_rows(
            cart_items_df,
            "cart_id",
            "id",
            user_id="user_id",
            created_at="cart_created_at",
        ),
        "cart_items": cart_items_df.drop("user_id", "cart_created_at"),
    }


def _extract_parent_rows(
    df: DataFrame, parent_key: str, order_by: str, **columns: str
) -> DataFrame:
    # Child rows may have conflicting parent attributes; use the first row's values, even if they are null.
    first_value_exprs = (
        expr(f"min_by({column}, {order_by}) as {alias}")
        for alias, column in columns.items()
    )
    return (
        df.groupBy(parent_key)
        .agg(*first_value_exprs)
        .withColumnRenamed(parent_key, "id")
    )


def _explode_child_rows(
    parent_df: DataFrame, parent_key: str, array_column: str
) -> DataFrame:
    exploded_df = parent_df.selectExpr(
        f"id as {parent_key}", f"posexplode({array_column}) as (position, entry)"
    )
    return exploded_df.filter("entry is not null").select(
        parent_key, "position", "entry.*"
    )
