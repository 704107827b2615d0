"""Append order history in separately committed batches."""

from pyspark.sql import DataFrame, SparkSession

from stallbook.loading.normalize import (
    QUARANTINE,
    split_by_status_validity,
    with_default_status,
)
from stallbook.operators.batches import split_key_ranges
from stallbook.operators.joins import unseen
from stallbook.sources.changes import Append
from stallbook.sources.shop import Shop, Source
from stallbook.sources.store import Store

_COLUMNS = (
    "id",
    "customer_id",
    "shipping_address_id",
    "status",
    "total_amount",
    "created_at",
    "delivered_at",
)


def load_orders(
    spark: SparkSession, source: Source, output: str | None = None, *, batches: int = 3
) -> DataFrame:
    """Append the exported orders to the stored table in batches and return all stored orders.

    Null statuses default to pending, and orders with an unknown status are quarantined (``loaded`` is
    false). Each batch is committed atomically to the orders and quarantine tables. Orders stored by an
    earlier run are skipped, so a rerun may use any number of batches.
    """
    store = Store(spark, output)
    orders_df = with_default_status(
        Shop.open(spark, source)["orders"].select(*_COLUMNS)
    )
    existing_df = _read_stored_orders(store) if "orders" in store else None
    for batch_filter in split_key_ranges(orders_df, "id", batches):
        batch_df = orders_df.filter(batch_filter)
        if existing_df is not None:
            batch_df = unseen(batch_df, existing_df.filter(batch_filter), ["id"])
        valid_df, rejected_df = split_by_status_validity(batch_df)
        store.commit([Append("orders", valid_df), Append(QUARANTINE, rejected_df)])
    return _read_stored_orders(store)


def _read_stored_orders(store: Store) -> DataFrame:
    loaded_df = store.read("orders").selectExpr(*_COLUMNS, "true as loaded")
    return loaded_df.union(
        store.read(QUARANTINE).selectExpr(*_COLUMNS, "false as loaded")
    )
