"""Streaming jobs that process the full request log and the follow-up log."""

from pyspark.sql import DataFrame, SparkSession

from stallbook.lifecycle.outcomes import OUTCOMES_TABLE
from stallbook.replay.followups import plan_followups, read_stored_receipts
from stallbook.replay.job import plan_replay, replay_request_log, read_replay_outcomes
from stallbook.replay.references import FOLLOWUP_OUTCOMES
from stallbook.sources.shop import Shop, Source
from stallbook.streaming.reorder import OrderedLog
from stallbook.streaming.runner import DEFAULT_STREAM_OPTIONS, StreamOptions

REQUEST_LOG = OrderedLog(
    "request_log", plan_replay, OUTCOMES_TABLE, "held_requests", "late_requests"
)
FOLLOWUP_LOG = OrderedLog(
    "followup_log",
    plan_followups,
    FOLLOWUP_OUTCOMES,
    "held_followups",
    "late_followups",
)


def stream_request_log(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    pace: StreamOptions = DEFAULT_STREAM_OPTIONS,
    lateness: int = 0,
    drain: bool = False,
) -> DataFrame:
    """Process the request log as a stream and return the outcome of every request so far.

    Each micro-batch is replayed against the table state from the previous one, with follow-on rules applied. Duplicate
    requests are skipped. A request is buffered in ``held_requests``, which survives restarts, until a ``seq`` higher by
    ``lateness`` has arrived. ``drain`` marks the log as complete and flushes the buffer when the stream ends.

    If no request is out of order by more than ``lateness``, the final state matches ``replay_request_log`` exactly. A
    request that arrives too late to be reordered is processed on arrival and recorded in ``late_requests``.
    """
    shop = Shop.for_update(spark, source, output)
    REQUEST_LOG.run(shop, pace, lateness, drain)
    return read_replay_outcomes(shop)


def stream_followup_log(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    pace: StreamOptions = DEFAULT_STREAM_OPTIONS,
    lateness: int = 0,
    drain: bool = False,
) -> DataFrame:
    """Stream the follow-up log to ship, cancel, deliver, refund and return newly placed orders.

    Unprocessed entries in the request log are replayed first. Receipts and stored progress are shared with
    ``replay_followup_log``, so either job can resume from the other. ``lateness`` and ``drain`` work as in
    ``stream_request_log``, using the tables ``held_followups`` and ``late_followups``: a cancellation that arrives
    before its order is placed is buffered instead of being rejected as not found.
    """
    shop = Shop.for_update(spark, source, output)
    replay_request_log(spark, shop)
    FOLLOWUP_LOG.run(shop, pace, lateness, drain)
    return read_stored_receipts(shop)
