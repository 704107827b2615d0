"""Input size estimation that does not trigger a Spark job."""

from urllib.parse import unquote

from pyspark.sql import DataFrame

from stallbook.session import get_rows_per_block
from stallbook.sources.files import SharedPath

_BYTES_PER_ROW = 32
_MAX_SMALL_BLOCKS = 4
_MAX_SMALL_FILES = 64


def is_small(df: DataFrame) -> bool:
    """Return whether ``df`` reads only a few Parquet files whose footer row counts total at most a few blocks.

    Spark's size estimate must also be small, which rules out joins that could fan out. That estimate is not enough
    on its own because it is based on compressed bytes. Operators skip skew handling for small inputs; this check
    never affects their results.
    """
    spark = df.sparkSession
    plan = df._jdf.queryExecution().optimizedPlan()
    if (
        int(str(plan.stats().sizeInBytes()))
        > get_rows_per_block(spark) * _BYTES_PER_ROW
    ):
        return False
    row_count, leaves = 0, plan.collectLeaves()
    for leaf in map(leaves.apply, range(leaves.size())):
        if leaf.maxRows().isDefined():
            row_count += leaf.maxRows().get()
        elif (
            leaf.nodeName() == "LogicalRelation"
            and leaf.relation().toString() == "parquet"
        ):
            files = leaf.relation().inputFiles()
            if len(files) > _MAX_SMALL_FILES:
                return False
            row_count += sum(
                SharedPath(spark, unquote(file)).parquet_rows() for file in files
            )
        else:
            return False
    return row_count <= _MAX_SMALL_BLOCKS * get_rows_per_block(spark)
