"""Denormalise loaded tables back to the export format and validate the load with a round-trip comparison."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from stallbook.loading.marketplace import load_marketplace
from stallbook.loading.normalize import get_primary_key
from stallbook.operators.joins import union_by_name
from stallbook.sources.changes import Replace
from stallbook.sources.normalized import denormalize
from stallbook.sources.schemas import (
    DATABASE_TABLES,
    EXPORT_SCHEMAS,
    EXPORT_NAMES,
    conform_to_schema,
)
from stallbook.sources.scratch import scratch_path
from stallbook.sources.shop import Shop, Source
from stallbook.sources.store import Store


def export_marketplace(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    loaded: str | None = None,
) -> DataFrame:
    """Denormalise the loaded tables into an export and return per-table row counts comparing it with the source.

    ``loaded`` is the output directory of ``load_marketplace``; if omitted, the source is loaded first. All eleven
    tables are overwritten in one commit, and ``output`` is a valid input for any job. Array comparisons ignore
    element order and nulls, and ``category_ids`` is also deduplicated before comparison.
    """
    if loaded is None:
        load_marketplace(spark, source, loaded := scratch_path(spark))
    normalized_shop = Shop.open(spark, Shop(spark), loaded)
    store = Store(spark, output)
    export_names = {table: EXPORT_NAMES.get(table, table) for table in DATABASE_TABLES}
    store.commit(
        [
            Replace(
                name,
                conform_to_schema(normalized_shop[table], EXPORT_SCHEMAS[table]),
                {"exported": True},
            )
            for table, name in export_names.items()
        ]
    )
    source_shop = Shop.open(spark, source)
    return union_by_name(
        _compare_with_source(table, source_shop[table], store.read(name))
        for table, name in export_names.items()
    )


def denormalize_tables(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Build the export tables from the 21 normalised tables of a catalog or database.

    Pass the result to ``Shop.with_tables`` to run jobs directly on those tables.
    """
    return {
        table: conform_to_schema(
            denormalize(table, tables.__getitem__), EXPORT_SCHEMAS[table]
        )
        for table in DATABASE_TABLES
    }


def _compare_with_source(
    table: str, source_df: DataFrame, exported_df: DataFrame
) -> DataFrame:
    def canonicalize_column(column: str, data_type: str) -> str:
        if not data_type.startswith("array"):
            return column
        array_expr = f"array_distinct({column})" if column == "category_ids" else column
        return f"coalesce(sort_array(array_compact({array_expr})), array()) as {column}"

    primary_key = get_primary_key(table)
    row_expr = f"struct({', '.join(canonicalize_column(*field) for field in EXPORT_SCHEMAS[table].items())})"
    joined_df = source_df.selectExpr(*primary_key, f"{row_expr} as before").join(
        exported_df.selectExpr(*primary_key, f"{row_expr} as after"),
        primary_key,
        "full",
    )
    return joined_df.select(
        lit(EXPORT_NAMES.get(table, table)).alias("table_name"),
        expr("count(before) as rows_source"),
        expr("count(after) as rows_exported"),
        expr("count_if(before = after) as rows_equal"),
        expr("count_if(before != after) as rows_changed"),
        expr("count_if(after is null) as rows_missing"),
    )
