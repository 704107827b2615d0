"""A copy of the orders table, range-partitioned by order year."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stallbook.functions.text import render_first_match
from stallbook.loading.normalize import split_by_status_validity
from stallbook.sources.changes import Replace
from stallbook.sources.scratch import write_parquet
from stallbook.sources.shop import Shop, Source
from stallbook.sources.store import Store

TABLE = "orders_partitioned"
YEAR_BOUNDS = (2025, 2026, 2027)
LAST_PARTITION = "p_future"


def get_partition_name(year: int, bounds: Sequence[int]) -> str:
    """Return the name of the partition containing ``year``. ``bounds`` are exclusive upper bounds."""
    return next(
        (f"p{bound - 1}" for bound in sorted(bounds) if year < bound), LAST_PARTITION
    )


def partition_orders_by_year(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    bounds: Sequence[int] = YEAR_BOUNDS,
) -> DataFrame:
    """Overwrite the year-partitioned copy of the orders and return it.

    The copy keeps the order date but sets ``delivered_at`` to null. Orders with an unknown status are quarantined.
    """
    store = Store(spark, output)
    _write_partitioned_copy(Shop.open(spark, source), store, bounds)
    return store.read(TABLE)


def read_orders_for_year(
    spark: SparkSession, source: Source, output: str | None = None, *, year: int = 2025
) -> DataFrame:
    """Read one year of orders using partition pruning, first rebuilding the copy if it is missing or stale."""
    shop = Shop.open(spark, source)
    store = Store(spark, output)
    properties = store.tables[TABLE].properties if TABLE in store else {}
    bounds = properties.get("bounds", YEAR_BOUNDS)
    if properties.get("input") != shop.fingerprint(["orders"]):
        _write_partitioned_copy(shop, store, bounds)
    partition = get_partition_name(year, bounds)
    return (
        store.read(TABLE)
        .filter(f"partition_name = '{partition}'")
        .filter(
            f"created_at between make_date({year:d}, 1, 1) and make_date({year:d}, 12, 31)"
        )
        .drop("partition_name")
    )


def _write_partitioned_copy(shop: Shop, store: Store, bounds: Sequence[int]) -> None:
    valid_df, rejected_df = split_by_status_validity(shop["orders"])
    range_predicates = {
        get_partition_name(bound - 1, bounds): f"year(created_at) < {bound:d}"
        for bound in sorted(bounds)
    }
    orders_df = valid_df.selectExpr(
        "id",
        "customer_id",
        "shipping_address_id",
        "status",
        "total_amount",
        "cast(created_at as date) as created_at",
        "cast(null as date) as delivered_at",
    ).withColumn(
        "partition_name",
        render_first_match(range_predicates | {LAST_PARTITION: "true"}),
    )
    write_partitioned = partial(write_parquet, partition_by="partition_name")
    properties = {"bounds": list(bounds), "input": shop.fingerprint(["orders"])}
    store.commit(
        [
            Replace(TABLE, orders_df, properties, write_partitioned),
            Replace(f"{TABLE}_quarantine", rejected_df),
        ]
    )
