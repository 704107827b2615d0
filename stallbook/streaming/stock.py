"""Request log streams that persist the state of each stock row across micro-batches.

Each micro-batch uses the same logic and outcomes table as the batch job, so a duplicate request is counted once
regardless of which job sees it first. This also splits hot keys, whereas a stateful operator would send all requests
for a hot product through a single task.

Files may arrive in any order; the result always matches processing in ``seq`` order. A request that arrives out of
order for its stock row rewinds that row (``lifecycle.rewind``) and is recorded in the ``late_requests`` table.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from stallbook.lifecycle.inventory import ACTION, plan_movements
from stallbook.lifecycle.outcomes import read_outcomes
from stallbook.maintenance.alerts import STOCK_COUNT, plan_counts, read_stored_alerts
from stallbook.sources.changes import Change
from stallbook.sources.requests import filter_by_action
from stallbook.sources.schemas import STOCK_KEY
from stallbook.sources.shop import Shop, Source
from stallbook.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    StreamSpec,
    StreamOptions,
    read_table_stream,
    run_streams,
)


def stream_low_stock_alerts(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    pace: StreamOptions = DEFAULT_STREAM_OPTIONS
) -> DataFrame:
    """Emit an alert when an incoming stock count takes a row below its threshold, and return all alerts so far."""
    shop = Shop.for_update(spark, source, output)
    _run_request_stream(shop, pace, STOCK_COUNT, plan_counts)
    return read_stored_alerts(shop, STOCK_COUNT, "int")


def stream_update_inventory(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    pace: StreamOptions = DEFAULT_STREAM_OPTIONS
) -> DataFrame:
    """Apply incoming stock movements, rejecting removals that would make stock negative and logging the rest.

    Returns the available quantity and request counts for every stock row with at least one request.
    """
    shop = Shop.for_update(spark, source, output)
    _run_request_stream(shop, pace, ACTION, plan_movements)
    request_counts = (
        read_outcomes(shop, ACTION, *STOCK_KEY, "accepted")
        .groupBy(*STOCK_KEY)
        .agg(
            expr("count_if(accepted) as accepted_requests"),
            expr("count_if(not accepted) as rejected_requests"),
        )
    )
    return request_counts.join(shop["inventory"], STOCK_KEY).selectExpr(
        *STOCK_KEY,
        "cast(quantity_available as bigint) as quantity_available",
        "accepted_requests",
        "rejected_requests"
    )


def _run_request_stream(
    shop: Shop,
    pace: StreamOptions,
    action: str,
    plan_changes: Callable[[Shop], list[Change]],
) -> None:
    requests = filter_by_action(read_table_stream(shop, "request_log", pace), action)
    run_streams(
        shop,
        pace,
        StreamSpec(
            action,
            requests,
            lambda batch_df: plan_changes(shop.with_tables(request_log=batch_df)),
        ),
    )
