"""Write tables in the export format that jobs read."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stallbook.session import run_concurrently
from stallbook.sources.schemas import EXPORT_SCHEMAS, conform_to_schema, empty_table
from stallbook.sources.scratch import write_parquet
from stallbook.sources.shop import Shop
from stallbook.sources.store import count_rows


def write_export(
    spark: SparkSession, tables: Mapping[str, DataFrame], output_dir: str
) -> DataFrame:
    """Write each table to ``<output_dir>/<name>.parquet``, which must not exist, and return the row counts.

    Tables in ``EXPORT_SCHEMAS`` are cast to their schema, or written empty if not provided.
    """
    shop = Shop(spark, str(output_dir))
    conformed_tables = {
        name: (
            conform_to_schema(tables[name], columns)
            if name in tables
            else empty_table(spark, columns)
        )
        for name, columns in EXPORT_SCHEMAS.items()
    }
    tables = {**tables, **conformed_tables}
    run_concurrently(
        spark,
        [partial(write_parquet, df, shop.path(name)) for name, df in tables.items()],
    )
    written_tables = {
        name: spark.read.schema(df.schema).parquet(shop.path(name))
        for name, df in tables.items()
    }
    return count_rows(spark, written_tables)
