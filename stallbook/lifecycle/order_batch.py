"""Atomically commit a batch of orders to all seven affected tables and summarize the commit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from stallbook.lifecycle.outcomes import pending
from stallbook.lifecycle.placement import ACTION, plan_placements
from stallbook.loading.normalize import coupon_usage
from stallbook.operators.joins import union_by_name
from stallbook.sources.changes import Replace
from stallbook.sources.partitions import partition_in
from stallbook.sources.schemas import conform_to_schema, get_stored_columns
from stallbook.sources.shop import Shop, Source
from stallbook.sources.store import Draft, Snapshot, Store, count_rows

APPENDED_TABLES = (
    "orders",
    "order_items",
    "payments",
    "stock_movements",
    "coupon_usage",
)
UPDATED_TABLES = ("inventory", "coupons")
TABLES = APPENDED_TABLES + UPDATED_TABLES

_BATCH_MARKER = "order_batch"


class RollbackFailed(RuntimeError):
    """Raised when stored row counts after a rollback differ from those before the batch."""


def commit_order_batch(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Place the pending orders in one atomic commit and return per-table row counts read from storage.

    Readers see the batch in all seven tables or in none. If a write fails midway, the batch is
    rolled back and the stored row counts are verified before the error is re-raised. If no orders are pending,
    the previous batch's commit summary is returned.
    """
    shop = _with_stored_tables(spark, source, output)
    store = shop.store
    if _BATCH_MARKER not in store.marks or not pending(shop, ACTION).isEmpty():
        _stage_batch(shop).publish({_BATCH_MARKER: store.version + 1})
    return _build_commit_summary(
        store.at(store.marks[_BATCH_MARKER] - 1), store.at(store.marks[_BATCH_MARKER])
    )


def rehearse_order_batch(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Dry-run the pending orders: stage the batch, roll it back and verify that row counts are unchanged.

    Returns each table's row count before staging, while staged, and after the rollback.
    """
    shop = Shop.for_update(spark, source, output)
    # Reference the exported tables instead of copying them, so a dry run writes little besides the batch.
    usage_changes = (
        []
        if shop.has_changed("coupon_usage")
        else [Replace("coupon_usage", coupon_usage(shop.exported("orders")))]
    )
    shop.commit([*shop.starting_points(TABLES), *usage_changes])
    before = _counts(shop.store)
    draft = _stage_batch(shop)
    try:
        staged = _counts(draft)
    finally:
        draft.discard()
    after = _check_unchanged(shop.store, before)
    values_sql = ", ".join(
        f"('{table}', {before[table]}L, {staged[table]}L, {after[table]}L)"
        for table in TABLES
    )
    return spark.sql(f"values {values_sql}").toDF(
        "table_name", "rows_before", "rows_staged", "rows_after"
    )


def _with_stored_tables(
    spark: SparkSession, source: Source, output: str | None
) -> Shop:
    shop = Shop.for_update(spark, source, output)
    missing = {table: shop[table] for table in TABLES if not shop.has_changed(table)}
    if "coupon_usage" in missing:
        missing["coupon_usage"] = coupon_usage(shop.exported("orders"))
    if missing:
        shop.commit(
            [
                Replace(table, conform_to_schema(df, get_stored_columns(table)))
                for table, df in missing.items()
            ]
        )
    return shop


def _stage_batch(shop: Shop) -> Draft:
    before = shop.store.at(shop.store.version)
    changes = plan_placements(shop, pending(shop, ACTION))
    try:
        return shop.stage(changes)
    except Exception:
        _check_unchanged(shop.store, _counts(before))
        raise


def _counts(tables: Snapshot) -> dict[str, int]:
    return dict(tables.row_counts(TABLES).collect())


def _check_unchanged(store: Store, expected: dict[str, int]) -> dict[str, int]:
    actual = _counts(Store(store.spark, store.root))
    if actual != expected:
        raise RollbackFailed(f"expected {expected} in {store.root}, found {actual}")
    return actual


def _get_updated_rows(before: Snapshot, after: Snapshot, table: str) -> DataFrame:
    changed_partitions = set(
        map(
            partition_in,
            after.tables[table].folders.keys() - before.tables[table].folders.keys(),
        )
    )
    return after.read(table, changed_partitions.__contains__).subtract(
        before.read(table, changed_partitions.__contains__)
    )


def _build_commit_summary(before: Snapshot, after: Snapshot) -> DataFrame:
    updates = {
        table: _get_updated_rows(before, after, table) for table in UPDATED_TABLES
    }
    counts = {
        "rows_before": before.row_counts(TABLES),
        "rows_updated": count_rows(after.spark, updates),
        "rows_after": after.row_counts(TABLES),
    }
    return _combine_counts(counts).selectExpr(
        "table_name",
        "rows_before",
        "rows_after - rows_before as rows_inserted",
        "rows_updated",
        "rows_after",
    )


def _combine_counts(counts: dict[str, DataFrame]) -> DataFrame:
    all_counts = union_by_name(
        df.withColumnRenamed("row_count", name) for name, df in counts.items()
    )
    return all_counts.groupBy("table_name").agg(
        *(expr(f"coalesce(sum({name}), 0) as {name}") for name in counts)
    )
