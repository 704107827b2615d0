"""Range-based splitting of a table into batches that are committed sequentially."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, percentile_approx


def split_key_ranges(df: DataFrame, key: str, num_batches: int) -> list[Column]:
    """Return ascending range predicates on an integer key that split rows about evenly and together cover all values.

    Unlike hashing, ranges preserve key order and let Parquet skip the data of other batches.
    """
    if num_batches < 1:
        raise ValueError("batches must be at least 1")
    boundaries = []
    if num_batches > 1:
        quantiles = [i / num_batches for i in range(1, num_batches)]
        boundaries = sorted(
            set(df.select(percentile_approx(key, quantiles, 1000)).first()[0] or [])
        )
    if not boundaries:
        return [lit(True)]
    inner_ranges = (
        f"{key} > {low} and {key} <= {high}" for low, high in pairwise(boundaries)
    )
    return [
        expr(condition)
        for condition in (
            f"{key} <= {boundaries[0]}",
            *inner_ranges,
            f"{key} > {boundaries[-1]}",
        )
    ]
