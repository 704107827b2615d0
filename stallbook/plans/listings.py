"""Display order and first-page size for each report.

Reports are complete and unsorted. A page is a top-k query, which Spark runs without a full sort.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

DEFAULT_PAGE_ROWS = 100

# Sort columns; a leading minus means descending. Nulls sort lowest.
DISPLAY_ORDER = {
    "product_catalog": ["product_id"],
    "customers_without_orders": ["customer_id"],
    "seller_product_counts": ["-total_products"],
    "order_sellers": ["order_id"],
    "products_ordered": ["id"],
    "products_never_ordered": ["id"],
    "products_above_category_avg": ["category_name", "-base_price"],
    "top_priced_per_seller": ["seller_name", "price_rank"],
    "monthly_active_customers": ["-months_active"],
    "unused_coupons": ["id"],
    "seller_best_products": ["-total_qty_sold"],
    "failed_payment_orders": ["order_id"],
    "product_rating_summary": ["-avg_rating", "-total_reviews"],
    "sellers_above_avg_revenue": ["-total_revenue"],
    "repeat_customers": ["-completed_orders"],
    "category_paths": ["full_path"],
    "returns_with_refunds": ["order_id"],
    "one_star_sellers": ["seller_name"],
    "sellers_by_unique_customers": ["customer_rank"],
    "unconverted_cart_items": ["-cart_age_days"],
    "category_product_rank": ["category_name", "revenue_rank"],
    "category_top_products": ["category_name", "revenue_rank"],
    "customer_order_sequence": ["email", "order_sequence"],
    "seller_running_revenue": ["business_name", "order_month"],
    "seller_revenue_change": ["business_name", "order_month"],
    "seller_revenue_growth": ["business_name", "order_month"],
    "seller_revenue_drops": ["change"],
    "rolling_daily_revenue": ["order_date"],
    "customer_spend_rank": ["spend_rank"],
    "product_revenue_quartiles": ["revenue_quartile", "-total_revenue"],
    "customer_order_span": ["email"],
    "order_line_share": ["order_id", "-pct_of_order"],
    "customer_order_gaps": ["email", "this_order_date"],
    "seller_best_month": ["-monthly_revenue"],
    "product_rank_improvers": ["-rank_improvement"],
    "cumulative_daily_orders": ["order_date"],
    "seller_revenue_percentile": ["-percentile_rank"],
    "category_top_sellers": ["category_name", "seller_rank"],
    "customer_aov_vs_platform": ["-customer_avg_order_value"],
    "dedupe_cart_items": ["cart_id", "product_id"],
    "monthly_revenue_view": ["business_name", "order_month"],
    "low_stock_view": ["-units_below_threshold"],
    "customer_order_history_view": ["customer_email", "order_id"],
    "abandoned_cart_view": ["-cart_age_days"],
}

# Per-report overrides of the default page size.
PAGE_ROWS = {
    "repeat_customers": 50,
    "customer_spend_rank": 50,
    "customer_order_span": 50,
    "customer_aov_vs_platform": 50,
    "abandoned_cart_view": 50,
    "delivered_order_items": 1,
}


def get_page_size(job_name: str) -> int:
    """Return the number of rows on a report's first page."""
    return PAGE_ROWS.get(job_name, DEFAULT_PAGE_ROWS)


def sort_for_display(job_name: str, df: DataFrame) -> DataFrame:
    """Sort a job's result for display, using the remaining columns as tiebreakers for a deterministic order."""
    sort_keys = DISPLAY_ORDER.get(job_name, [])
    tiebreakers = [
        column
        for column in df.columns
        if column not in {key.lstrip("-") for key in sort_keys}
    ]
    return df.orderBy(
        *(desc(key[1:]) if key.startswith("-") else key for key in sort_keys),
        *tiebreakers
    )


def get_first_page(
    job_name: str, df: DataFrame, page_size: int | None = None
) -> DataFrame:
    """Return the first ``page_size`` rows in display order, defaulting to the job's configured page size."""
    return sort_for_display(job_name, df).limit(
        get_page_size(job_name) if page_size is None else page_size
    )
