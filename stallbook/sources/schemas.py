"""Schemas for the exported tables and the ledger tables that jobs maintain."""

from pyspark.sql import DataFrame, SparkSession

from stallbook.functions.money import AMOUNT_TYPE, RATING_TYPE, TOTAL_TYPE

Columns = dict[str, str]

ID = "bigint"
TEXT = "string"
TIME = "timestamp_ntz"

ORDER_STATUSES = ("pending", "confirmed", "shipped", "delivered", "cancelled")

EXPORT_SCHEMAS: dict[str, Columns] = {
    "users": {
        "id": ID,
        "email": TEXT,
        "role": TEXT,
        "created_at": TIME,
        "loyalty_points": "int",
        "business_name": TEXT,
        "commission_rate": "decimal(5,2)",
        "is_verified": "boolean",
    },
    "categories": {"id": TEXT, "parent_id": TEXT, "name": TEXT, "slug": TEXT},
    "products": {
        "id": ID,
        "seller_id": ID,
        "brand_name": TEXT,
        "sku": TEXT,
        "name": TEXT,
        "base_price": AMOUNT_TYPE,
        "status": TEXT,
        "category_ids": "array<string>",
    },
    "inventory": {
        "product_id": ID,
        "warehouse_id": ID,
        "warehouse_name": TEXT,
        "warehouse_location": TEXT,
        "quantity_available": "int",
        "reorder_threshold": "int",
    },
    "coupons": {
        "id": ID,
        "code": TEXT,
        "type": TEXT,
        "discount_value": AMOUNT_TYPE,
        "max_uses": "int",
        "used_count": "int",
        "min_order_value": AMOUNT_TYPE,
        "expires_at": TIME,
    },
    "orders": {
        "id": ID,
        "customer_id": ID,
        "shipping_address_id": ID,
        "status": TEXT,
        "total_amount": AMOUNT_TYPE,
        "created_at": TIME,
        "delivered_at": TIME,
        "coupon_id": ID,
    },
    "order_items": {
        "id": ID,
        "order_id": ID,
        "product_id": ID,
        "seller_id": ID,
        "quantity": "int",
        "unit_price": AMOUNT_TYPE,
    },
    "payments": {
        "id": ID,
        "order_id": ID,
        "method": TEXT,
        "status": TEXT,
        "gateway_reference": TEXT,
        "attempts": (
            "array<struct<attempt_number:int,status:string,response_code:string,attempted_at:timestamp_ntz>>"
        ),
    },
    "feedback": {
        "id": ID,
        "kind": TEXT,
        "product_id": ID,
        "customer_id": ID,
        "created_at": TIME,
        "stars": "int",
        "moderation_status": TEXT,
        "title": TEXT,
        "body": TEXT,
        "is_verified_purchase": "boolean",
        "helpful_votes": "int",
    },
    "returns": {
        "id": ID,
        "order_id": ID,
        "order_item_id": ID,
        "customer_id": ID,
        "reason_code": TEXT,
        "item_condition": TEXT,
        "return_window_valid": "boolean",
        "refunds": f"array<struct<amount:{AMOUNT_TYPE},method:string>>",
    },
    "cart_items": {
        "id": ID,
        "cart_id": ID,
        "user_id": ID,
        "cart_created_at": TIME,
        "product_id": ID,
        "quantity": "int",
        "added_at": TIME,
    },
    "request_log": {
        "seq": ID,
        "requested_at": TIME,
        "action": TEXT,
        "customer_id": ID,
        "address_id": ID,
        "order_id": ID,
        "order_item_id": ID,
        "payment_id": ID,
        "return_id": ID,
        "product_id": ID,
        "warehouse_id": ID,
        "quantity": "int",
        "threshold": "int",
        "amount": AMOUNT_TYPE,
        "coupon_code": TEXT,
        "method": TEXT,
        "movement": TEXT,
        "note": TEXT,
        "reason_code": TEXT,
        "item_condition": TEXT,
        "old_status": TEXT,
        "new_status": TEXT,
    },
    "followup_log": {
        "seq": ID,
        "requested_at": TIME,
        "action": TEXT,
        "placed_seq": ID,
        "customer_id": ID,
        "address_id": ID,
        "product_id": ID,
        "warehouse_id": ID,
        "quantity": "int",
        "amount": AMOUNT_TYPE,
        "coupon_code": TEXT,
        "method": TEXT,
        "movement": TEXT,
        "reason_code": TEXT,
        "item_condition": TEXT,
        "old_status": TEXT,
        "new_status": TEXT,
    },
}

# Exported tables that are part of the shop's database.
DATABASE_TABLES = tuple(
    table for table in EXPORT_SCHEMAS if table not in ("request_log", "followup_log")
)

# Tables that are exported under another name.
EXPORT_NAMES = {"orders": "shop_orders", "returns": "order_returns"}

# Request log columns populated by each action.
ACTION_COLUMNS = {
    "place_order": (
        "customer_id",
        "address_id",
        "product_id",
        "warehouse_id",
        "quantity",
        "coupon_code",
        "method",
    ),
    "cancel_order": ("order_id",),
    "mark_order_delivered": ("order_id",),
    "refund_payment": ("payment_id", "return_id", "amount", "method"),
    "process_return": (
        "order_id",
        "order_item_id",
        "customer_id",
        "reason_code",
        "item_condition",
        "method",
    ),
    "update_inventory": ("product_id", "warehouse_id", "quantity", "movement", "note"),
    "apply_coupon": ("coupon_code", "amount"),
    "status_change": ("order_id", "old_status", "new_status"),
    "stock_count": ("product_id", "warehouse_id", "quantity", "threshold"),
}

STOCK_KEY = ["product_id", "warehouse_id"]
SELLER_MONTH_KEY = ["seller_id", "order_month"]

# Balances are widened to 64-bit integers once jobs start adding to them.
WIDENED_COLUMNS: dict[str, Columns] = {"inventory": {"quantity_available": "bigint"}}

# Tables that start empty and are populated by jobs.
LEDGER_SCHEMAS: dict[str, Columns] = {
    "stock_movements": {
        "product_id": ID,
        "warehouse_id": ID,
        "movement_type": TEXT,
        "quantity": "int",
        "note": TEXT,
        "cause": TEXT,
        "source_id": ID,
        "order_item_id": ID,
    },
    "stock_adjustments": {
        "cause": TEXT,
        "product_id": ID,
        "warehouse_id": ID,
        "change": "bigint",
        "movements_logged": "bigint",
    },
    "inventory_alerts": {
        "seq": ID,
        "action": TEXT,
        "product_id": ID,
        "warehouse_id": ID,
        "current_qty": "bigint",
        "threshold": "int",
        "alerted_at": TIME,
    },
    "invoices": {
        "payment_id": ID,
        "order_id": ID,
        "invoice_number": TEXT,
        "tax_amount": AMOUNT_TYPE,
        "total_amount": AMOUNT_TYPE,
    },
    "refunds": {
        "return_id": ID,
        "payment_id": ID,
        "amount": AMOUNT_TYPE,
        "method": TEXT,
    },
    "coupon_usage": {"coupon_id": ID, "customer_id": ID, "order_id": ID},
    "monthly_revenue": {
        "seller_id": ID,
        "order_month": TEXT,
        "monthly_revenue": TOTAL_TYPE,
        "previous_revenue": TOTAL_TYPE,
        "change_kind": TEXT,
        "merge": "int",
    },
    "counted_lines": {"id": ID},
    "dated_orders": {"order_id": ID, "month": "date"},
    "undated_lines": {
        "order_id": ID,
        "seller_id": ID,
        "cents": "bigint",
        "lines": "bigint",
    },
    "product_ids": {"id": ID},
    "order_totals": {"id": ID, "total_amount": AMOUNT_TYPE},
    "lines_by_id": {"id": ID, "order_id": ID, "product_id": ID, "quantity": "int"},
    "lines_by_order": {"id": ID, "order_id": ID, "product_id": ID, "quantity": "int"},
    "live_ratings": {
        "product_id": ID,
        "total_ratings": "bigint",
        "avg_rating": RATING_TYPE,
    },
    "live_carts": {
        "cart_id": ID,
        "product_id": ID,
        "cart_item_id": ID,
        "quantity": "int",
        "added_at": TIME,
    },
    "live_revenue": {
        "seller_id": ID,
        "order_month": TEXT,
        "monthly_revenue": TOTAL_TYPE,
        "line_count": "bigint",
    },
    "arrived_orders": {"order_id": ID, "month": "date"},
    "waiting_lines": {
        "order_id": ID,
        "seller_id": ID,
        "cents": "bigint",
        "lines": "bigint",
    },
    "late_requests": {
        "seq": ID,
        "action": TEXT,
        "product_id": ID,
        "warehouse_id": ID,
        "handled_after": ID,
    },
    "request_outcomes": {
        "seq": ID,
        "action": TEXT,
        "accepted": "boolean",
        "reason": TEXT,
        "message": TEXT,
        "order_id": ID,
        "order_item_id": ID,
        "payment_id": ID,
        "return_id": ID,
        "product_id": ID,
        "warehouse_id": ID,
        "quantity": "int",
        "threshold": "int",
        "movement": TEXT,
        "note": TEXT,
        "requested_at": TIME,
        "reorder_threshold": "int",
        "balance_before": "bigint",
        "balance_after": "bigint",
        "total_amount": TOTAL_TYPE,
        "discount": TOTAL_TYPE,
        "refund_amount": AMOUNT_TYPE,
        "movements_logged": "bigint",
        "payments_refunded": "bigint",
        "units_restored": "bigint",
        "delivered_at": TIME,
        "invoice_number": TEXT,
        "tax_amount": AMOUNT_TYPE,
        "invoice_total": AMOUNT_TYPE,
        "stock_change": "bigint",
        "movements": "bigint",
        "invoices": "bigint",
        "alerts": "bigint",
    },
}
LEDGER_SCHEMAS["held_requests"] = EXPORT_SCHEMAS["request_log"]
LEDGER_SCHEMAS["held_followups"] = EXPORT_SCHEMAS["followup_log"]
LEDGER_SCHEMAS["late_followups"] = LEDGER_SCHEMAS["late_requests"]
LEDGER_SCHEMAS["followup_outcomes"] = LEDGER_SCHEMAS["request_outcomes"] | {
    "placed_order_id": ID,
    "placed_item_id": ID,
    "placed_payment_id": ID,
    "order_status": TEXT,
    "payment_status": TEXT,
}

# Ledgers that hold business data rather than internal job state.
SHOP_LEDGERS = (
    "stock_movements",
    "inventory_alerts",
    "invoices",
    "refunds",
    "coupon_usage",
)

# Narrow lookup tables used by streams, mapped to their source tables.
LOOKUP_COPIES = {
    "product_ids": "products",
    "order_totals": "orders",
    "lines_by_id": "order_items",
    "lines_by_order": "order_items",
}

# Partition keys of stored tables. Ids are partitioned by range, other columns by value. Updates never modify them.
PARTITION_KEYS = {
    "products": ["id"],
    "inventory": ["product_id"],
    "orders": ["id"],
    "order_items": ["order_id"],
    "payments": ["id"],
    "stock_movements": ["cause", "source_id"],
    "inventory_alerts": ["seq"],
    "invoices": ["payment_id"],
    "request_outcomes": ["seq"],
    "followup_outcomes": ["seq"],
    "monthly_revenue": ["order_month"],
    "counted_lines": ["id"],
    "dated_orders": ["order_id"],
    "undated_lines": ["order_id"],
    "product_ids": ["id"],
    "order_totals": ["id"],
    "lines_by_id": ["id"],
    "lines_by_order": ["order_id"],
    "live_ratings": ["product_id"],
    "live_carts": ["cart_id"],
    "live_revenue": ["order_month"],
    "arrived_orders": ["order_id"],
    "waiting_lines": ["order_id"],
}


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from a table or has the wrong type."""


def get_stored_columns(table: str) -> Columns:
    """Return the schema used to store a ledger or exported table."""
    return LEDGER_SCHEMAS.get(table) or EXPORT_SCHEMAS[table] | WIDENED_COLUMNS.get(
        table, {}
    )


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def conform_to_schema(df: DataFrame, columns: Columns) -> DataFrame:
    """Select only the declared columns and cast them to their types, filling missing columns with null."""
    quoted_names = {name: f"`{name}`" for name in df.columns}
    return df.selectExpr(
        *(
            f"cast({quoted_names.get(name, 'null')} as {data_type}) as `{name}`"
            for name, data_type in columns.items()
        )
    )


def empty_table(spark: SparkSession, columns: Columns) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins against it are optimized away."""
    return conform_to_schema(spark.range(0).filter("false"), columns)


def validate_schema(table: str, actual_columns: Columns) -> None:
    """Raise ``SchemaMismatch`` listing every declared column that is missing or has the wrong type."""
    mismatches = [
        f"{name} is {actual_columns.get(name, 'missing')}, expected {data_type}"
        for name, data_type in EXPORT_SCHEMAS[table].items()
        if actual_columns.get(name) != data_type
    ]
    if mismatches:
        raise SchemaMismatch(f"{table}: " + "; ".join(mismatches))
