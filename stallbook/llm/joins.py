"""Broadcast join helpers that avoid shuffling the documents when the other side is known to be small."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

BROADCAST_ROWS_CONF = "spark.stallbook.broadcastRows"
DEFAULT_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the row count is within the configured limit; otherwise fall back to a shuffle join.

    Expects a materialized DataFrame of fixed-width rows.
    """
    max_rows = int(
        df.sparkSession.conf.get(BROADCAST_ROWS_CONF, str(DEFAULT_BROADCAST_ROWS))
    )
    return broadcast(df) if df.count() <= max_rows else df
