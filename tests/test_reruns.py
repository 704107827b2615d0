"""Test that rerunning an interrupted job twice gives the same result as a single clean run."""

from stallbook.plans.registry import JOBS
from stallbook.sql_equivalents import get_sql_equivalents
from tests.support.frames import assert_matches_sql, stored

# Maps each job to the commit at which it is interrupted.
INTERRUPTION_POINTS = {
    "load_marketplace": 9,
    "load_orders": 2,
    "load_catalog": 1,
    "derive_payments": 1,
    "partition_orders_by_year": 1,
    "order_items_projection": 1,
    "cluster_tables": 1,
    "deduct_stock_for_items": 1,
    "restock_for_returns": 1,
    "restock_for_cancellations": 1,
    "refresh_product_ratings": 2,
    "invoice_payments": 1,
    "low_stock_alerts": 1,
    "merge_order_status_changes": 3,
    "refresh_monthly_revenue": 2,
    "product_avg_ratings": 1,
}


def test_rerun_after_interruption_is_idempotent(
    spark, messy, tmp_path, stop_at_commit, for_each
):
    def check_rerun(name):
        output = str(tmp_path / name)
        with stop_at_commit(output, INTERRUPTION_POINTS[name]):
            JOBS[name](spark, messy, output)
        JOBS[name](spark, messy, output)
        recovered_state = stored(spark, output)
        assert_matches_sql(
            JOBS[name](spark, messy, output), get_sql_equivalents()[name], messy
        )
        assert stored(spark, output) == recovered_state

    for_each(INTERRUPTION_POINTS, check_rerun)
