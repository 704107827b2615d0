"""Read the request log, which has at-least-once delivery semantics."""

from pyspark.sql import DataFrame

from stallbook.sources.schemas import ACTION_COLUMNS

CANCELLATION_FILTER = "action = 'status_change' and new_status = 'cancelled' and old_status != 'cancelled'"


def filter_by_action(request_log: DataFrame, action: str) -> DataFrame:
    """Return the log rows for an action, including duplicates, with only the columns that the action populates."""
    return request_log.filter(f"action = '{action}'").selectExpr(
        "seq", "requested_at", "action", *ACTION_COLUMNS[action]
    )


def get_distinct_requests(request_log: DataFrame, action: str) -> DataFrame:
    """Return the deduplicated requests for an action."""
    return filter_by_action(request_log, action).distinct()


def get_cancellations(request_log: DataFrame) -> DataFrame:
    """Return the ``seq`` and ``order_id`` of each distinct order cancellation in the log."""
    return request_log.filter(CANCELLATION_FILTER).select("seq", "order_id").distinct()
