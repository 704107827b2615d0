"""Test that every job with a SQL equivalent returns exactly the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from stallbook.plans.registry import JOBS
from stallbook.sql_equivalents import get_sql_equivalents
from tests.support.frames import assert_matches_sql

SQL = get_sql_equivalents()

# Jobs that use a different code path for skewed groups.
GROUP_SPLITTING_JOBS = [
    "cancel_orders",
    "cluster_tables",
    "customer_order_gaps",
    "customer_order_history_view",
    "customer_order_sequence",
    "customer_order_span",
    "customer_orders",
    "derive_payments",
    "low_stock_alerts",
    "mark_orders_delivered",
    "order_line_share",
    "process_returns",
    "product_markdowns",
    "product_revenue_quartiles",
    "refund_payments",
    "stream_low_stock_alerts",
    "stream_update_inventory",
    "update_inventory",
]


@pytest.fixture(scope="module", params=["sample", "messy", "empty"])
def comparisons(spark, request):
    """Yield a SQL comparison future per selected job for one export. The jobs are small, so they run concurrently."""
    export_dir = request.getfixturevalue(request.param)
    selected_tests = (
        item
        for item in request.session.items
        if item.originalname == "test_job_matches_its_sql"
    )

    def compare_with_sql(name):
        assert_matches_sql(JOBS[name](spark, export_dir), SQL[name], export_dir)

    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(compare_with_sql, name)
            for name in {item.callspec.params["name"] for item in selected_tests}
        }


@pytest.mark.parametrize("name", SQL)
def test_job_matches_its_sql(comparisons, name):
    comparisons[name].result()
