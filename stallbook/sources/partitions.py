"""Partition stored tables so that small updates and lookups touch only a few folders."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from stallbook.sources.schemas import ID, PARTITION_KEYS, Columns
from stallbook.sources.scratch import write_parquet

RANGE_BITS = "spark.stallbook.rangeBits"
DEFAULT_RANGE_BITS = 22
# Folders under SMALL_FOLDER_BYTES are compacted once a partition has MOST_SMALL_FOLDERS of them.
SMALL_FOLDER_BYTES = 32 << 20
MOST_SMALL_FOLDERS = 16

_PARTITION_COLUMN = "part"
_SIGNIFICANT_BITS = 12


def get_partition_expr(spark: SparkSession, table: str, columns: Columns) -> str | None:
    """Return the SQL partition expression for a new table, or None if the table is unpartitioned.

    Ids are bucketed into ranges of ``2 ** spark.stallbook.rangeBits``. Ranges widen once the ids are thousands of times
    larger than that, which bounds the number of partitions even for sparse ids.
    """
    partition_keys = PARTITION_KEYS.get(table, ())
    if not partition_keys or not columns.keys() >= set(partition_keys):
        return None
    range_bits = int(spark.conf.get(RANGE_BITS, str(DEFAULT_RANGE_BITS)))

    def build_range_expr(key: str) -> str:
        shift_bits = f"greatest({range_bits}, length(bin({key})) - {_SIGNIFICANT_BITS})"
        return f"shiftleft(shiftright({key}, {shift_bits}), {shift_bits})"

    return f"'p' || concat_ws('_', {', '.join(build_range_expr(key) if columns[key] == ID else key for key in partition_keys)})"


def collect_partitions(rows: DataFrame, partition_expr: str | None) -> set[str | None]:
    """Collect the distinct partition values of ``rows``. The value is None for an unpartitioned table."""
    return {
        partition
        for (partition,) in rows.selectExpr(partition_expr or "null")
        .distinct()
        .collect()
    }


def estimate_partition_bytes(
    rows: DataFrame, partition_expr: str | None
) -> dict[str | None, int]:
    """Estimate the in-memory size of ``rows`` in bytes per partition, assuming scalar columns."""
    string_length_exprs = (
        f"coalesce(octet_length({name}), 0)"
        for name, dtype in rows.dtypes
        if dtype == "string"
    )
    row_size_expr = " + ".join([f"{8 * len(rows.columns)}L", *string_length_exprs])
    row_sizes_df = rows.selectExpr(
        f"{partition_expr or 'null'} as {_PARTITION_COLUMN}", f"{row_size_expr} as size"
    )
    return dict(row_sizes_df.groupBy(_PARTITION_COLUMN).sum("size").collect())


def partition_in(folder: str) -> str | None:
    """Parse the partition value from a folder path, or return None if it may hold rows from any partition."""
    return unquote(folder.partition(f"/{_PARTITION_COLUMN}=")[2]) or None


def range_start(partition: str) -> int:
    """Return the inclusive lower bound of a range partition on a single id column."""
    return int(partition.removeprefix("p"))


def write_partitions(
    rows: DataFrame,
    path: str,
    partition_expr: str,
    sort_by: Sequence[str],
    rebalance: bool,
) -> None:
    """Write ``rows`` as Parquet, with one subfolder per partition.

    With ``rebalance``, a small partition gets one writer and a skewed one several. Otherwise, rows are not shuffled.
    """
    keyed_df = rows.withColumn(_PARTITION_COLUMN, expr(partition_expr))
    output_df = keyed_df.hint("rebalance", _PARTITION_COLUMN) if rebalance else keyed_df
    write_parquet(
        output_df.sortWithinPartitions(_PARTITION_COLUMN, *sort_by),
        path,
        _PARTITION_COLUMN,
    )


def find_folders_to_compact(folder_sizes: Mapping[str, int]) -> list[str]:
    """Return the small folders of each partition that has reached the compaction threshold."""
    small_folders = defaultdict(list)
    for folder, size in folder_sizes.items():
        if size < SMALL_FOLDER_BYTES:
            small_folders[partition_in(folder)].append(folder)
    return [
        folder
        for folders in small_folders.values()
        if len(folders) >= MOST_SMALL_FOLDERS
        for folder in folders
    ]
