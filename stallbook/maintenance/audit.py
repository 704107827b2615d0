"""Audit the primary key, foreign key, not-null and check constraints that a database enforces but Parquet does not."""

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, element_at, expr, lit

from stallbook.operators.joins import union_by_name
from stallbook.sources.schemas import EXPORT_NAMES, ORDER_STATUSES, STOCK_KEY
from stallbook.sources.shop import Shop, Source

# (child table, foreign key column, parent table whose id is referenced)
FOREIGN_KEYS = [
    ("orders", "customer_id", "users"),
    ("orders", "coupon_id", "coupons"),
    ("order_items", "seller_id", "users"),
    ("order_items", "order_id", "orders"),
    ("order_items", "product_id", "products"),
    ("payments", "order_id", "orders"),
    ("inventory", "product_id", "products"),
    ("feedback", "customer_id", "users"),
    ("feedback", "product_id", "products"),
    ("returns", "customer_id", "users"),
    ("returns", "order_id", "orders"),
]

# Table -> (primary key columns, other non-nullable columns)
REQUIRED = {
    "users": (["id"], []),
    "categories": (["id"], []),
    "products": (["id"], []),
    "inventory": (STOCK_KEY, []),
    "coupons": (["id"], []),
    "orders": (["id"], ["customer_id", "created_at"]),
    "order_items": (["id"], ["order_id", "product_id"]),
    "payments": (["id"], ["order_id"]),
    "feedback": (["id"], ["kind", "product_id"]),
    "returns": (["id"], ["order_id"]),
    "cart_items": (["id"], ["cart_id", "product_id"]),
}

# Check constraints. As in SQL, a condition that evaluates to null passes.
VALUE_RULES = {
    "inventory": {"stock not negative": "quantity_available >= 0"},
    "coupons": {"uses within cap": "used_count <= max_uses"},
    "orders": {"known status": f"status in {ORDER_STATUSES}"},
    "feedback": {"one to five stars": "stars between 1 and 5"},
}


def audit_constraints(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows that violate each primary key, not-null and check constraint, in one scan per table.

    Other jobs assume unique keys and non-null required columns, so run this first on any new kind of export.
    """
    shop = Shop.open(spark, source)
    return union_by_name(_count_violations(table, shop[table]) for table in REQUIRED)


def _count_violations(table: str, df: DataFrame) -> DataFrame:
    key_columns, required_columns = REQUIRED[table]
    key_list = ", ".join(key_columns)
    has_key = " and ".join(f"{column} is not null" for column in key_columns)
    count_exprs = {
        f"{column} not null": f"count_if({column} is null)"
        for column in (*key_columns, *required_columns)
    }
    count_exprs[f"{key_list} unique"] = (
        f"count_if({has_key}) - count(distinct {key_list})"
    )
    count_exprs |= {
        rule: f"count_if(not ({condition}))"
        for rule, condition in VALUE_RULES.get(table, {}).items()
    }
    map_args = ", ".join(
        f"'{rule}', {count_expr}" for rule, count_expr in count_exprs.items()
    )
    return (
        df.selectExpr("count(*) as total_rows", f"map({map_args}) as violations")
        .selectExpr("total_rows", "explode(violations) as (rule, violating_rows)")
        .selectExpr(
            f"'{EXPORT_NAMES.get(table, table)}' as table_name",
            "rule",
            "total_rows",
            "violating_rows",
        )
    )


def audit_foreign_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Count the null and dangling references for each foreign key.

    Each child table is scanned once and pre-aggregated by key value before the join, so
    a hot key contributes only one row.
    """
    shop = Shop.open(spark, source)
    fk_names = []
    stack_args_by_table = defaultdict(list)
    for table, column, parent_table in FOREIGN_KEYS:
        fk_names.append(f"{EXPORT_NAMES.get(table, table)}.{column}")
        stack_args_by_table[table].append(
            f"{len(fk_names)}, '{parent_table}', {column}"
        )
    fk_values_df = union_by_name(
        shop[table].selectExpr(
            f"stack({len(stack_args)}, {', '.join(stack_args)}) as (link, target, id)"
        )
        for table, stack_args in stack_args_by_table.items()
    )
    parent_tables = dict.fromkeys(parent_table for _, _, parent_table in FOREIGN_KEYS)
    parent_ids_df = union_by_name(
        shop[parent_table].selectExpr(
            f"'{parent_table}' as target", "id", "true as known"
        )
        for parent_table in parent_tables
    )
    value_counts_df = (
        fk_values_df.groupBy("link", "target", "id")
        .count()
        .join(parent_ids_df, ["target", "id"], "left")
    )
    zero_counts_df = spark.range(1, len(fk_names) + 1, numPartitions=1).selectExpr(
        "int(id) as link", "0L as count"
    )
    is_dangling = "id is not null and known is null"
    return (
        union_by_name([value_counts_df, zero_counts_df])
        .groupBy("link")
        .agg(
            expr("sum(count) as total_rows"),
            expr("sum(if(id is null, count, 0)) as null_rows"),
            expr(f"sum(if({is_dangling}, count, 0)) as dangling_rows"),
            expr(f"count_if({is_dangling}) as dangling_values"),
        )
        .withColumn("link", element_at(lit(fk_names), col("link")))
    )
