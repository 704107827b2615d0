"""Denormalize tables into the export schema that all jobs expect."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

Reader = Callable[[str], DataFrame]

_SELLER_PROFILE_COLUMNS = ("business_name", "commission_rate", "is_verified")
_ATTEMPT_STRUCT = "struct(attempt_number, status, response_code, attempted_at)"

# Joins that rebuild each exported table: (left join key, right table, right join key, aggregations by output column).
_DENORMALIZATION_JOINS: dict[str, list[tuple[str, str, str, dict[str, str]]]] = {
    "users": [
        (
            "id",
            "customer_profiles",
            "user_id",
            {"loyalty_points": "min(loyalty_points)"},
        ),
        (
            "id",
            "seller_profiles",
            "user_id",
            {column: f"min({column})" for column in _SELLER_PROFILE_COLUMNS},
        ),
    ],
    "products": [
        ("brand_id", "brands", "id", {"brand_name": "min(name)"}),
        (
            "id",
            "product_categories",
            "product_id",
            {"category_ids": "sort_array(collect_list(category_id))"},
        ),
    ],
    "inventory": [
        (
            "warehouse_id",
            "warehouses",
            "id",
            {"warehouse_name": "min(name)", "warehouse_location": "min(location)"},
        )
    ],
    "orders": [("id", "coupon_usage", "order_id", {"coupon_id": "min(coupon_id)"})],
    "payments": [
        (
            "id",
            "payment_transactions",
            "payment_id",
            {"attempts": f"sort_array(collect_list({_ATTEMPT_STRUCT}))"},
        )
    ],
    "returns": [
        (
            "id",
            "refunds",
            "return_id",
            {"refunds": "sort_array(collect_list(struct(amount, method)))"},
        )
    ],
    "cart_items": [
        (
            "cart_id",
            "cart",
            "id",
            {"user_id": "min(user_id)", "cart_created_at": "min(created_at)"},
        )
    ],
}


def denormalize(table: str, read_table: Reader) -> DataFrame:
    """Add the export's extra columns to a normalized table, using ``read_table`` to load tables by name.

    Each related table is aggregated to one row per key and left-joined, so Spark eliminates the join if its columns
    are unused. Collected arrays are no larger than they were in the original exported row.
    """
    if table == "feedback":
        ratings, reviews = (
            read_table(f"{kind}s").withColumn("kind", lit(kind))
            for kind in ("rating", "review")
        )
        return ratings.unionByName(reviews, allowMissingColumns=True)
    df = read_table(table)
    for left_key, right_table, right_key, aggregations in _DENORMALIZATION_JOINS.get(
        table, []
    ):
        agg_exprs = (F.expr(expr).alias(name) for name, expr in aggregations.items())
        aggregated_df = (
            read_table(right_table)
            .dropna(subset=right_key)
            .groupBy(col(right_key).alias("_key"))
            .agg(*agg_exprs)
        )
        df = (
            df.drop(*aggregations)
            .join(aggregated_df, col(left_key) == col("_key"), "left")
            .drop("_key")
        )
    return df


def parts_of(table: str) -> list[str]:
    """Return the names of the normalized tables that make up an exported table."""
    return (
        ["ratings", "reviews"]
        if table == "feedback"
        else [
            table,
            *(join_spec[1] for join_spec in _DENORMALIZATION_JOINS.get(table, [])),
        ]
    )


def build_denormalized_sql(table: str, database: str) -> str:
    """Build the ``denormalize`` joins as a SQL subquery over a database's normalized tables, for use in views."""
    query = f"{database}.{table}"
    for left_key, right_table, right_key, aggregations in _DENORMALIZATION_JOINS.get(
        table, []
    ):
        agg_exprs = ", ".join(
            f"{expr} as {name}" for name, expr in aggregations.items()
        )
        aggregated_sql = f"select {right_key} as _key, {agg_exprs} from {database}.{right_table} group by 1"
        query = f"(select * except (_key) from {query} left join ({aggregated_sql}) on {left_key} = _key)"
    return query
