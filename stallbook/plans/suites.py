"""Running a whole set of reports in one job and storing each."""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial, reduce
from inspect import signature

from pyspark.sql import DataFrame, SparkSession

from stallbook.defaults import AS_OF
from stallbook.loading.marketplace import load_marketplace
from stallbook.reports import (
    carts,
    catalog,
    customers,
    measures,
    orders,
    product_sales,
    sellers,
    trends,
)
from stallbook.session import run_concurrently
from stallbook.sources.changes import Replace
from stallbook.sources.scratch import scratch_path, write_compact
from stallbook.sources.shop import Shop, Source
from stallbook.sources.store import Store

Report = Callable[..., DataFrame]

RELATIONAL_REPORTS = (
    catalog.product_catalog,
    catalog.products_ordered,
    catalog.products_never_ordered,
    catalog.products_above_category_avg,
    catalog.top_priced_per_seller,
    catalog.product_rating_summary,
    catalog.category_paths,
    catalog.unused_coupons,
    customers.customers_without_orders,
    customers.monthly_active_customers,
    customers.repeat_customers,
    sellers.seller_product_counts,
    sellers.seller_best_products,
    sellers.sellers_above_avg_revenue,
    sellers.one_star_sellers,
    sellers.sellers_by_unique_customers,
    orders.order_sellers,
    orders.failed_payment_orders,
    orders.returns_with_refunds,
    carts.unconverted_cart_items,
)

WINDOW_REPORTS = (
    product_sales.category_product_rank,
    product_sales.category_top_products,
    product_sales.category_top_sellers,
    product_sales.product_revenue_quartiles,
    product_sales.product_rank_improvers,
    orders.order_line_share,
    customers.customer_order_sequence,
    customers.customer_order_span,
    customers.customer_order_gaps,
    customers.customer_spend_rank,
    customers.customer_aov_vs_platform,
    sellers.seller_revenue_percentile,
    trends.seller_running_revenue,
    trends.seller_revenue_change,
    trends.seller_revenue_growth,
    trends.seller_revenue_drops,
    trends.seller_best_month,
    trends.rolling_daily_revenue,
    trends.cumulative_daily_orders,
    carts.dedupe_cart_items,
)

_WINDOW_INPUTS = (
    "users",
    "categories",
    "products",
    "orders",
    "order_items",
    "cart_items",
)
_RELATIONAL_INPUTS = (*_WINDOW_INPUTS, "coupons", "payments", "feedback", "returns")

# What several reports of a suite start from, in stages of which each may read those before it.
_WINDOW_SHARED_MEASURES = (
    (
        trends.seller_trends,
        measures.product_revenue,
        measures.buyer_spend,
        customers.customer_histories,
    ),
)
_ALL_SHARED_MEASURES = (
    (measures.business_names, measures.seller_sales, measures.seller_product_sales),
    *_WINDOW_SHARED_MEASURES,
)


def run_relational_reports(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Store the twenty catalogue, customer, seller, payment and cart reports, and count their rows."""
    return _run_suite(
        Shop.open(spark, source),
        Store(spark, output),
        RELATIONAL_REPORTS,
        _RELATIONAL_INPUTS,
        as_of,
    )


def run_window_reports(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Store the twenty ranking, running-total and trend reports, and count their rows.

    Revenue per seller-month and per product is computed once for the eight reports that start from it.
    """
    shop = Shop.open(spark, source)
    return _run_suite(
        shop,
        Store(spark, output),
        WINDOW_REPORTS,
        _WINDOW_INPUTS,
        as_of,
        _WINDOW_SHARED_MEASURES,
    )


def report_loaded_marketplace(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    loaded: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Store all forty reports from the normalised tables alone, and count their rows.

    ``loaded`` is the folder that ``load_marketplace`` wrote; without it the source is loaded first.
    """
    if loaded is None:
        load_marketplace(spark, source, loaded := scratch_path(spark))
    shop = Shop.open(spark, Shop(spark), loaded)
    reports = RELATIONAL_REPORTS + WINDOW_REPORTS
    return _run_suite(
        shop,
        Store(spark, output),
        reports,
        _RELATIONAL_INPUTS,
        as_of,
        _ALL_SHARED_MEASURES,
    )


def build_report(report: Report, shop: Shop, as_of: datetime) -> DataFrame:
    """Call a report, passing ``as_of`` if it depends on the time."""
    timing = {"as_of": as_of} if "as_of" in signature(report).parameters else {}
    return report(shop.spark, shop, **timing)


def _run_suite(
    shop: Shop,
    store: Store,
    reports: Sequence[Report],
    inputs: Sequence[str],
    as_of: datetime,
    shared: Sequence[Sequence[measures.Measure]] = (),
) -> DataFrame:
    # Each report is committed on its own, stamped with its input, so a rerun computes only what is missing.
    if not shop.is_normalized:
        shop.check_schemas(inputs)
    stamp = {"input": shop.fingerprint(inputs), "as_of": as_of.isoformat()}
    missing = [
        report for report in reports if not store.is_stamped(report.__name__, stamp)
    ]
    if missing:
        shop = reduce(_with_measures, shared, shop)

    def run(report: Report) -> None:
        store.commit(
            [
                Replace(
                    report.__name__,
                    build_report(report, shop, as_of),
                    stamp,
                    write_compact,
                )
            ]
        )

    run_concurrently(shop.spark, [partial(run, report) for report in missing])
    return store.row_counts(report.__name__ for report in reports).withColumnRenamed(
        "table_name", "report"
    )


def _with_measures(shop: Shop, stage: Sequence[measures.Measure]) -> Shop:
    scratch = Store(shop.spark)
    scratch.commit(
        [
            Replace(measure.__name__, measure(shop), write=write_compact)
            for measure in stage
        ]
    )
    return shop.with_tables(**{name: scratch.read(name) for name in scratch.tables})
