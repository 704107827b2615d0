"""Ranking operators for groups that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    dense_rank,
    desc,
    desc_nulls_last,
    expr,
    lit,
    row_number,
    shiftright,
)

from stallbook.operators.joins import attach
from stallbook.operators.ordered import OrderedGroups
from stallbook.sources.scratch import materialize

BAND_BITS = 16


def with_ranks(
    df: DataFrame, keys: Sequence[str], score_col: str, *, descending: bool = True
) -> DataFrame:
    """Add ``rank``, ``dense_rank`` and ``group_size`` based on an integer score. Null scores sort lowest.

    Rows are pre-aggregated by score, so ties cannot cause skew. Scores are ranked within bands of 65,536
    consecutive values, and only one total per band is shuffled to a group's task. The number of bands stays
    small regardless of row count: occupying n bands requires scores that sum to n^2 * 16,384.
    """
    direction = desc_nulls_last if descending else asc_nulls_first

    def sum_preceding(
        partition_keys: Sequence[str], order_col: str, value: Column | str
    ) -> Column:
        window = Window.partitionBy(*partition_keys).orderBy(direction(order_col))
        return coalesce(
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
        )

    band_keys = [*keys, "_band"]
    score_counts = df.groupBy(*keys, score_col).agg(expr("count(*) as _ties"))
    score_counts = score_counts.withColumn("_band", shiftright(score_col, BAND_BITS))
    band_counts = score_counts.groupBy(*band_keys).agg(
        expr("sum(_ties) as _rows"), expr("count(_ties) as _scores")
    )
    band_offsets = band_counts.select(
        *band_keys,
        sum_preceding(keys, "_band", "_rows").alias("_rows_offset"),
        sum_preceding(keys, "_band", "_scores").alias("_scores_offset"),
        F.sum("_rows").over(Window.partitionBy(*keys)).alias("group_size"),
    )
    within_band_offsets = score_counts.withColumns(
        {
            "_rows_ahead": sum_preceding(band_keys, score_col, "_ties"),
            "_scores_ahead": sum_preceding(band_keys, score_col, lit(1)),
        }
    )
    ranks = attach(within_band_offsets, band_offsets, band_keys).selectExpr(
        *keys,
        score_col,
        "_rows_offset + _rows_ahead + 1 as rank",
        "_scores_offset + _scores_ahead + 1 as dense_rank",
        "group_size",
    )
    return attach(df, ranks, [*keys, score_col])


def top_n_with_ties(
    df: DataFrame,
    keys: Sequence[str],
    score_col: str,
    n: int,
    *,
    dense: bool = False,
    small_groups: bool = False,
) -> DataFrame:
    """Return each group's rows with ``rank`` at most ``n``, by descending integer score. Ties share a rank.

    Any number of rows may tie for first place, so only ``n`` scores per group are ranked in a single task and then
    joined back. Set ``small_groups`` to use a standard window when group size is bounded, such as one row per month.
    """
    if small_groups:
        return _filter_by_rank(
            df, keys, [desc(score_col)], n, dense_rank() if dense else F.rank()
        )
    if n <= _window_group_limit_threshold(df):
        scores = df.select(*keys, score_col)
        top_scores = _filter_by_rank(
            scores.distinct() if dense else scores,
            keys,
            [desc(score_col)],
            n,
            row_number(),
        )
        return attach(
            df,
            top_scores.groupBy(*keys, score_col).agg(F.min("rank").alias("rank")),
            [*keys, score_col],
        )
    rank = col("dense_rank" if dense else "rank")
    return (
        with_ranks(df, keys, score_col)
        .filter(rank <= n)
        .select(*df.columns, rank.cast("int").alias("rank"))
    )


def top_n_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered in ``rank``. ``order`` must not have ties."""
    if n <= _window_group_limit_threshold(df):
        return _filter_by_rank(df, keys, order, n, row_number())
    numbered = OrderedGroups.of(df, keys, order).with_row_number("rank").rows
    return numbered.filter(f"rank <= {n:d}").withColumn("rank", col("rank").cast("int"))


def with_ntile(
    df: DataFrame, order: Sequence[Column | str], num_tiles: int
) -> DataFrame:
    """Add a global ntile as ``tile``. Tile sizes differ by at most one, with the larger tiles first."""
    df = materialize(df)
    tile_size, remainder = divmod(df.count(), num_tiles)
    tile_offsets = [
        tile * tile_size + min(tile, remainder) for tile in range(num_tiles)
    ]
    tile = " + ".join(f"cast(_place > {offset} as int)" for offset in tile_offsets)
    numbered = OrderedGroups.of(df, [], order).with_row_number("_place").rows
    return numbered.withColumn("tile", expr(tile)).drop("_place")


def _window_group_limit_threshold(df: DataFrame) -> int:
    """Return the largest rank limit for which Spark prunes rows map-side, before the window shuffle."""
    return int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )


def _filter_by_rank(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank: Column,
) -> DataFrame:
    return df.withColumn(
        "rank", rank.over(Window.partitionBy(*keys).orderBy(*order))
    ).filter(f"rank <= {n:d}")
