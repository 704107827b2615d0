"""Alerts for stock that drops below its reorder threshold."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from stallbook.lifecycle.outcomes import NOT_FOUND, record_outcomes, validate_requests
from stallbook.lifecycle.rewind import Rewind
from stallbook.operators.joins import look_up
from stallbook.operators.ordered import OrderedGroups, latest
from stallbook.sources.changes import Append, Change, Upsert
from stallbook.sources.schemas import STOCK_KEY
from stallbook.sources.scratch import materialize
from stallbook.sources.shop import Shop, Source

STOCK_COUNT = "stock_count"
ALERTS = "inventory_alerts"


def build_low_stock_alerts(updates_df: DataFrame) -> DataFrame:
    """Build alerts by comparing each update's ``old_qty`` and ``old_threshold`` to ``current_qty`` and ``threshold``.

    An alert fires only when stock crosses below the threshold, so it does not fire again until stock has recovered.
    """
    return updates_df.filter(
        "current_qty < threshold and old_qty >= old_threshold"
    ).selectExpr(
        "seq",
        "action",
        *STOCK_KEY,
        "current_qty",
        "threshold",
        "requested_at as alerted_at",
    )


def plan_counts(shop: Shop) -> list[Change]:
    """Return the changes that apply pending stock counts from the request log and raise their alerts.

    Each count supersedes the previous count for its inventory row, or the stored values if there is none. A
    late-arriving count does not overwrite stock set by a later count, but it can raise or retract that count's alert.
    """
    rewind = Rewind.of(shop, STOCK_COUNT)
    inventory_df = shop.near("inventory", rewind.sized_by)
    build_state_expr = "struct(bigint({}) as quantity, {} as threshold)".format
    rollback_state = expr(
        f"min_by({build_state_expr('balance_before', 'reorder_threshold')}, seq) as rewound"
    )
    initial_stock_df = inventory_df.join(
        rewind.undone.groupBy(*STOCK_KEY).agg(rollback_state), STOCK_KEY, "left"
    ).selectExpr(
        *STOCK_KEY,
        f"coalesce(rewound, {build_state_expr('quantity_available', 'reorder_threshold')}) as stored",
    )
    counts_df = validate_requests(
        look_up(rewind.requests, initial_stock_df, STOCK_KEY),
        {NOT_FOUND: "stored is null"},
    )
    count_history = OrderedGroups.of(counts_df, STOCK_KEY, ["seq"], rewind.sized_by)
    updates_df = materialize(
        count_history.with_preceding(
            old=latest(build_state_expr("quantity", "threshold"))
        ).rows.selectExpr(
            *counts_df.drop("stored").columns,
            "quantity as current_qty",
            "if(accepted, coalesce(old, stored).quantity, null) as old_qty",
            "if(accepted, coalesce(old, stored).threshold, null) as old_threshold",
        )
    )
    stock_fields = "seq, quantity as quantity_available, threshold as reorder_threshold"
    latest_counts_df = (
        updates_df.groupBy(*STOCK_KEY)
        .agg(expr(f"max(struct({stock_fields})) as last"))
        .select(*STOCK_KEY, "last.*")
    )
    unapplied_counts_df = latest_counts_df.join(rewind.undone, "seq", "left_anti")
    outcomes_df = updates_df.withColumnsRenamed(
        {"old_qty": "balance_before", "old_threshold": "reorder_threshold"}
    )
    updated_inventory_df = inventory_df.drop(
        "quantity_available", "reorder_threshold"
    ).join(unapplied_counts_df, STOCK_KEY)
    return [
        *rewind.corrected(
            record_outcomes(STOCK_COUNT, outcomes_df), rewind.undone, ["seq"]
        ),
        Upsert("inventory", updated_inventory_df, STOCK_KEY),
        *rewind.corrected(
            Append(ALERTS, build_low_stock_alerts(updates_df)),
            get_rolled_back_alerts(shop, rewind),
            ["seq"],
        ),
        *rewind.noted(),
    ]


def get_rolled_back_alerts(shop: Shop, rewind: Rewind) -> DataFrame:
    """Return the stored alerts for the requests that ``rewind`` rolls back."""
    return shop.near(ALERTS, rewind.undone).join(
        rewind.undone, ["seq", "action"], "left_semi"
    )


def read_stored_alerts(
    shop: Shop, action: str, quantity_type: str = "bigint"
) -> DataFrame:
    """Return the stored alerts raised by requests with the given ``action``."""
    quantity_expr = f"cast(current_qty as {quantity_type}) as current_qty"
    alerts_df = shop[ALERTS].filter(f"action = '{action}'")
    return alerts_df.selectExpr(
        "seq", *STOCK_KEY, quantity_expr, "threshold", "alerted_at"
    )


def low_stock_alerts(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Apply logged stock counts, alert whenever stock drops below its threshold, and return all stock count alerts.

    Raising the threshold above current stock also triggers an alert. Counts for unknown inventory rows are ignored.
    """
    shop = Shop.for_update(spark, source, output)
    shop.commit(plan_counts(shop))
    return read_stored_alerts(shop, STOCK_COUNT, "int")
