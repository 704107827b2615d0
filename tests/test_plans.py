"""Report suites and published views."""

from datetime import datetime

import pytest

from stallbook import Shop, Store
from stallbook.plans.publishing import (
    CONTROL_TOTALS,
    SUMMARIES,
    publish_reports,
    query_live_dashboards,
)
from stallbook.plans.registry import JOBS
from stallbook.plans.suites import report_loaded_marketplace, run_relational_reports
from stallbook.sql_equivalents import get_sql_equivalents
from tests.support.frames import assert_matches_sql, find_subplans, rows, settings

SQL = get_sql_equivalents()
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_suite_reruns_when_input_or_as_of_changes(spark, empty, export, output):
    assert {
        count for _, count in rows(run_relational_reports(spark, empty, output))
    } == {0}
    input_dir = export(coupons=[{"id": 1}])
    assert ("unused_coupons", 1) in rows(
        run_relational_reports(spark, input_dir, output)
    )
    run_relational_reports(spark, input_dir, output, as_of=datetime(2026, 4, 1))
    assert Store(spark, output).version == 60


def test_published_objects_replace_existing_ones_and_are_queryable_across_sessions(
    spark, empty, messy, output
):
    assert [count for _, _, count in rows(publish_reports(spark, empty, output))] == [
        0
    ] * 7
    published = rows(publish_reports(spark, messy, output))
    tables = [name for name, kind, _ in published if kind == "table"]
    assert tables == ["product_avg_ratings", "top_products_per_seller"]
    new_session = spark.newSession()
    for name, _, count in published:
        assert spark.table(name).count() == count
        assert_matches_sql(new_session.sql(f"select * from {name}"), SQL[name], messy)


def test_new_orders_update_views_but_not_summary_tables(spark, messy, output):
    totals = rows(query_live_dashboards(spark, messy, output))
    totals_by_phase = {(name, phase): metrics for name, phase, *metrics in totals}
    assert len(totals_by_phase) == 2 * len(CONTROL_TOTALS)
    assert all(
        totals_by_phase[name, "before"] == totals_by_phase[name, "after"]
        for name in SUMMARIES
    )
    new_session = spark.newSession()
    current_shop = Shop.open(spark, messy, output)
    for view in (
        "monthly_revenue_view",
        "low_stock_view",
        "customer_order_history_view",
    ):
        assert totals_by_phase[view, "before"] != totals_by_phase[view, "after"]
        assert rows(new_session.table(view)) == rows(JOBS[view](spark, current_shop))
    assert rows(query_live_dashboards(spark, messy, output)) == totals


def test_marketplace_reports_share_joins_and_use_zstd_compression(
    spark, messy, output, written_plans
):
    with settings(spark, NO_BROADCAST_CONF):
        report_loaded_marketplace(spark, messy, output)
    join_outputs = [
        path
        for path, plan in written_plans.items()
        if "/order_items/" in plan and "/orders/" in plan
    ]
    # One join each for seller sales, returns and recently ordered products.
    assert len(join_outputs) == 3
    (sellers_plan,) = (
        plan for path, plan in written_plans.items() if "/order_sellers/" in path
    )
    assert (
        sum(
            "/order_items/" in subplan
            for subplan in find_subplans(
                sellers_plan, "Exchange hashpartitioning(order_id"
            )
        )
        == 1
    )
    assert all(
        file.endswith(".zstd.parquet")
        for file in Store(spark, output).read("order_sellers").inputFiles()
    )
