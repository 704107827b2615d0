"""Replay the follow-up log, whose requests reference orders placed in either log."""

from pyspark.sql import DataFrame, SparkSession

from stallbook.lifecycle import placement
from stallbook.lifecycle.outcomes import OUTCOMES_TABLE
from stallbook.plans.publishing import register_tables
from stallbook.replay.job import (
    EFFECTS,
    deduplicate_requests,
    plan_replay,
    replay_in_batches,
    plan_settlement_changes,
)
from stallbook.replay.references import (
    FOLLOWUP_OUTCOMES,
    settle_references,
    with_statuses,
)
from stallbook.sources.changes import Append, Change
from stallbook.sources.schemas import (
    EXPORT_SCHEMAS,
    LEDGER_SCHEMAS,
    SHOP_LEDGERS,
    conform_to_schema,
)
from stallbook.sources.scratch import materialize
from stallbook.sources.shop import Shop, Source

PUBLISHED_TABLES = (
    "orders",
    "order_items",
    "payments",
    "returns",
    "inventory",
    "coupons",
    *SHOP_LEDGERS,
)

# SQL expressions that fill an accepted placement's receipt columns. For other requests, these columns
# describe the referenced order.
_PLACED_ORDER_COLUMNS = {
    "placed_order_id": "order_id",
    "placed_item_id": "order_item_id",
    "placed_payment_id": "payment_id",
    "order_status": "'confirmed'",
    "payment_status": "'success'",
}


def replay_followup_log(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    batch_rows: int = 100_000_000,
    database: str = "shop",
) -> DataFrame:
    """Replay the request log, then the follow-up log that ships, cancels, delivers, refunds and returns new orders.

    Clients cannot know which IDs the shop will assign, so a follow-up supplies ``placed_seq``. This resolves to the
    order, line item and payment of the latest accepted placement so far with that ``seq``, in either log. Unmatched
    requests are rejected as not found and are not retried. Stock released by a follow-up is available to later orders.

    Returns a receipt for each request: its outcome, the IDs it created or referenced, the order and payment status
    immediately afterwards, and the effects reported by ``replay_request_log``. Any session can query the updated
    tables in ``database``, even while the job is running. A rerun resumes from the last commit.
    """
    shop = Shop.for_update(spark, source, output)
    register_tables(shop, PUBLISHED_TABLES, database)
    replay_in_batches(
        shop, shop["request_log"], OUTCOMES_TABLE, plan_replay, batch_rows
    )
    replay_in_batches(
        shop, shop["followup_log"], FOLLOWUP_OUTCOMES, plan_followups, batch_rows
    )
    return read_stored_receipts(shop)


def read_stored_receipts(shop: Shop) -> DataFrame:
    """Return the receipts for all processed requests from both logs."""
    return _build_receipts("request_log", shop[OUTCOMES_TABLE]).union(
        _build_receipts("followup_log", shop[FOLLOWUP_OUTCOMES])
    )


def plan_followups(shop: Shop, followups: DataFrame) -> list[Change]:
    """Evaluate follow-up requests and return the changes to commit."""
    log = conform_to_schema(
        followups, EXPORT_SCHEMAS["request_log"] | EXPORT_SCHEMAS["followup_log"]
    )
    requests = deduplicate_requests(log)
    references = materialize(log.select("seq", "placed_seq").dropna().distinct())
    sales, after_sales, resolved = settle_references(shop, requests, references)
    changes, outcomes = plan_settlement_changes(shop, log, requests, sales, after_sales)
    enriched_outcomes = outcomes.join(
        with_statuses(shop, resolved, sales, after_sales), "seq", "left"
    )
    return [*changes, Append(FOLLOWUP_OUTCOMES, enriched_outcomes)]


def _build_receipts(log_name: str, outcomes: DataFrame) -> DataFrame:
    is_placed = f"action = '{placement.ACTION}' and accepted"
    order_exprs = (
        f"if({is_placed}, {expr}, {column}) as {column}"
        for column, expr in _PLACED_ORDER_COLUMNS.items()
    )
    return conform_to_schema(outcomes, LEDGER_SCHEMAS[FOLLOWUP_OUTCOMES]).selectExpr(
        f"'{log_name}' as log_name", "seq", "accepted", "reason", *order_exprs, *EFFECTS
    )
