"""Job that writes a synthetic export."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stallbook.defaults import AS_OF
from stallbook.seeding.tables import (
    SeedConfig,
    build_catalog,
    build_feedback,
    build_orders,
    build_parties,
    derive_after_sales,
)
from stallbook.sources.export import write_export


def seed_marketplace(
    spark: SparkSession,
    output: str,
    *,
    customers: int = 10_000,
    sellers: int = 5,
    products: int = 50,
    orders: int = 10_000_000,
    ratings: int = 50_000,
    as_of: datetime = AS_OF,
    seed: int = 0,
) -> DataFrame:
    """Write a synthetic export of the given size to a new directory and return its row counts.

    Carts and the request log are left empty.
    """
    config = SeedConfig(
        spark, customers, sellers, products, orders, ratings, as_of, seed
    )
    tables = (
        build_parties(config)
        | build_catalog(config)
        | build_orders(config)
        | build_feedback(config)
    )
    return write_export(
        spark, tables | derive_after_sales(config, tables["order_items"]), output
    )
