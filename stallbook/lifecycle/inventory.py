"""Apply stock movements in order, rejecting outbound movements that exceed the available balance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from stallbook.lifecycle.outcomes import (
    INVALID,
    NOT_FOUND,
    OUTCOMES_TABLE,
    record_outcomes,
    read_outcomes,
    validate_requests,
)
from stallbook.lifecycle.rewind import Rewind
from stallbook.maintenance.alerts import (
    ALERTS,
    build_low_stock_alerts,
    get_rolled_back_alerts,
    read_stored_alerts,
)
from stallbook.maintenance.stock_rules import adjust_stock
from stallbook.operators.balances import with_running_balance
from stallbook.operators.joins import look_up, union_by_name, unseen
from stallbook.operators.ordered import OrderedGroups
from stallbook.sources.changes import Append, Change
from stallbook.sources.schemas import STOCK_KEY
from stallbook.sources.scratch import materialize
from stallbook.sources.shop import Shop, Source

ACTION = "update_inventory"

# These movement types decrease stock; any other type, including null, increases it.
IS_OUTBOUND = "movement in ('stock_out', 'damaged')"
REQUIRED_STOCK = f"if(quantity >= 1 and {IS_OUTBOUND}, quantity, null)"
STOCK_DELTA = f"if(quantity >= 1, if({IS_OUTBOUND}, -quantity, quantity), 0)"

# Rejection reasons in order of precedence.
REJECTION_RULES = {
    INVALID: "quantity is null or quantity < 1",
    NOT_FOUND: "balance_before is null",
    "Cannot reduce stock below zero": f"{IS_OUTBOUND} and balance_before < quantity",
}


def update_inventory(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Apply the logged stock movements and return each request's outcome and resulting balance."""
    shop = Shop.for_update(spark, source, output)
    shop.commit(plan_movements(shop))
    return read_outcomes(
        shop, ACTION, *STOCK_KEY, "accepted", "reason", "balance_after"
    )


def update_inventory_with_alerts(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Apply the logged stock movements and return the low-stock alerts committed with them.

    Also backfills alerts for movements that another job applied without alerting.
    """
    shop = Shop.for_update(spark, source, output)
    shop.commit(plan_movements(shop, alerts=True))
    return read_stored_alerts(shop, ACTION)


def plan_movements(shop: Shop, alerts: bool = False) -> list[Change]:
    """Validate the pending movements in the request log and return the changes needed to apply them.

    A late-arriving request can change later stored outcomes, whose movements and alerts are then added or retracted.
    """
    rewind = Rewind.of(shop, ACTION)
    inventory = shop.near("inventory", rewind.sized_by)
    reversals = rewind.undone.groupBy(*STOCK_KEY).agg(
        expr("sum(balance_before - balance_after) as change")
    )
    opening_stock = inventory.join(reversals, STOCK_KEY, "left").selectExpr(
        *STOCK_KEY,
        "quantity_available + coalesce(change, 0) as opening",
        "reorder_threshold",
    )
    groups = OrderedGroups.of(
        look_up(rewind.requests, opening_stock, STOCK_KEY),
        STOCK_KEY,
        ["seq"],
        rewind.sized_by,
    )
    outcomes = materialize(
        with_movement_verdict(
            with_running_balance(
                groups, opening="opening", floor=REQUIRED_STOCK, delta=STOCK_DELTA
            )
        )
    )
    ledger_append = Append("stock_movements", build_movement_rows(outcomes))
    return [
        *rewind.corrected(record_outcomes(ACTION, outcomes), rewind.undone, ["seq"]),
        adjust_stock(outcomes.select(*reversals.columns).union(reversals)),
        *rewind.corrected(
            ledger_append, build_movement_rows(rewind.undone), ["cause", "source_id"]
        ),
        *_build_alert_changes(shop, rewind, outcomes, alerts),
        *rewind.noted(),
    ]


def with_movement_verdict(requests: DataFrame) -> DataFrame:
    """Validate requests that have a ``balance_before`` column, and add ``change`` and ``balance_after``."""
    return (
        validate_requests(requests, REJECTION_RULES)
        .withColumn("change", expr(f"if(accepted, {STOCK_DELTA}, 0)"))
        .withColumn("balance_after", expr("balance_before + change"))
    )


def build_movement_rows(outcomes: DataFrame) -> DataFrame:
    """Build stock ledger rows for the accepted requests."""
    return outcomes.filter("accepted").selectExpr(
        *STOCK_KEY,
        "movement as movement_type",
        "quantity",
        "note",
        "action as cause",
        "seq as source_id",
        "seq",
    )


def _build_alert_changes(
    shop: Shop, rewind: Rewind, outcomes: DataFrame, emit_new: bool
) -> list[Change]:
    if not emit_new and not (rewind.is_needed and shop.has_changed(ALERTS)):
        return []
    old_alerts = get_rolled_back_alerts(shop, rewind)
    new_alerts = _build_alerts(outcomes)
    if not emit_new:
        return rewind.corrected(
            Append(ALERTS, new_alerts.join(old_alerts, "seq", "left_semi")),
            old_alerts,
            ["seq"],
        )
    retained_outcomes = (
        shop[OUTCOMES_TABLE]
        .filter(f"action = '{ACTION}'")
        .join(rewind.undone, "seq", "left_anti")
    )
    backfill_alerts = unseen(_build_alerts(retained_outcomes), shop[ALERTS], ["seq"])
    return rewind.corrected(
        Append(ALERTS, union_by_name([new_alerts, backfill_alerts])),
        old_alerts,
        ["seq"],
    )


def _build_alerts(outcomes: DataFrame) -> DataFrame:
    thresholds = dict.fromkeys(["old_threshold", "threshold"], col("reorder_threshold"))
    balances = {"old_qty": col("balance_before"), "current_qty": col("balance_after")}
    return build_low_stock_alerts(outcomes.withColumns(balances | thresholds))
