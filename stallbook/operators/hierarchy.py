"""Traversal of a tree stored as an adjacency list."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from stallbook.sources.scratch import materialize

JUMPS_PER_PASS = 5


def with_lineage(nodes: DataFrame, label: str) -> DataFrame:
    """Return the nodes reachable from a root, with ``depth`` and ``lineage`` (the ``label`` values from root to node).

    ``nodes`` must have a unique ``id`` and a ``parent_id`` that is null for roots. Orphaned nodes,
    nodes in a cycle and their descendants are excluded.

    Each pass self-joins the known paths, multiplying their length (pointer jumping), so the number of
    passes is logarithmic in the depth and there is no depth limit.
    """
    paths = nodes.selectExpr("*", f"array({label}) as lineage", "parent_id as _above")
    max_length = 1
    while True:
        paths = materialize(_extend_paths(paths))
        max_length *= JUMPS_PER_PASS + 1
        rooted_paths = paths.filter("_above is null")
        # Depths are contiguous: if no rooted path has the current maximum length, no longer one exists.
        if rooted_paths.filter(f"size(lineage) = {max_length}").isEmpty():
            return rooted_paths.drop("_above").withColumn(
                "depth", expr("size(lineage) - 1")
            )


def _extend_paths(paths: DataFrame) -> DataFrame:
    ancestor_paths = paths.selectExpr(
        "id as _above", "lineage as _upper", "_above as _next"
    )
    node_columns = [name for name in paths.columns if name not in ("lineage", "_above")]
    for _ in range(JUMPS_PER_PASS):
        paths = (
            paths.join(ancestor_paths, "_above", "left")
            .filter("_above is null or _upper is not null")
            .selectExpr(
                *node_columns,
                "coalesce(concat(_upper, lineage), lineage) as lineage",
                "_next as _above",
            )
        )
    return paths
