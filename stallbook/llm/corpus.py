"""Helpers for reading corpus tables and selecting the columns that operators use."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, xxhash64

from stallbook.session import force_skew_join_optimization


def read_table(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table, such as ``documents``, ``pages``, ``conversations`` or ``embeddings``."""
    return spark.read.parquet(f"{corpus_dir}/{table_name}.parquet")


def select_id_and_text(
    docs: DataFrame, id_col: str, text_col: str, *extra_cols: Column
) -> DataFrame:
    """Select the given columns as ``doc_id`` and ``text``, followed by ``extra_cols``; null text becomes empty.

    Duplicates of a single text can make up a third of a corpus, so this also forces skew join optimization on the
    session.
    """
    force_skew_join_optimization(docs.sparkSession)
    text = coalesce(col(text_col).cast("string"), lit(""))
    return docs.select(col(id_col).alias("doc_id"), text.alias("text"), *extra_cols)


def select_hashed_texts(
    docs: DataFrame, id_col: str, text_col: str, *extra_cols: Column
) -> DataFrame:
    """Apply ``select_id_and_text`` and add ``text_hash``, which distinguishes rows even with null or duplicate ids."""
    return select_id_and_text(docs, id_col, text_col, *extra_cols).withColumn(
        "text_hash", xxhash64("text")
    )


def in_fold(key_col: str, fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of the key as a string, modulo ``n_folds``, is ``fold``; null keys are in no fold."""
    return (crc32(col(key_col).cast("string")) % n_folds).eqNullSafe(fold)
