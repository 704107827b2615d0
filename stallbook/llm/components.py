"""Distributed connected components."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, expr, posexplode

from stallbook.operators.joins import attach
from stallbook.sources.scratch import materialize

_EDGE_SCHEMA = "node bigint, root bigint"
_MAX_BUFFERED_BATCHES = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` of a two-column edge list to its ``root``, the smallest node in its component.

    Each iteration moves every edge one step closer to a root, and each task merges the components in its partition.
    Path lengths halve per iteration, and a high-degree node keeps at most one edge per task.
    """
    edges = materialize(
        edges.toDF("node", "root").mapInArrow(_contract_edges, _EDGE_SCHEMA)
    )
    while not _is_star_forest(edges):
        parents = (
            edges.groupBy("node")
            .agg(F.min("root").alias("parent"))
            .withColumnRenamed("node", "root")
        )
        shortcut_edges = attach(edges, parents, ["root"], "left").select(
            "node", coalesce("parent", "root").alias("root")
        )
        edges = materialize(
            shortcut_edges.repartition("node")
            .sortWithinPartitions("node")
            .mapInArrow(_contract_edges, _EDGE_SCHEMA)
        )
    return edges


def find_component_roots(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct nodes of an edge list, and the smallest node in each one's component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[roots]


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract edges into star graphs. Carry over the last node's edge, as later batches may hold more of its edges."""
    carryover = np.empty((2, 0), np.int64)
    batches = filter(len, batches)
    while buffered := list(islice(batches, _MAX_BUFFERED_BATCHES)):
        edges = np.hstack(
            [
                carryover,
                *(
                    [batch["node"].to_numpy(), batch["root"].to_numpy()]
                    for batch in buffered
                ),
            ]
        )
        star_edges = np.array(find_component_roots(*edges))
        star_edges = star_edges[:, star_edges[0] != star_edges[1]]
        is_last_node = star_edges[0] == edges[0, -1]
        carryover = star_edges[:, is_last_node]
        yield pa.record_batch(
            list(star_edges[:, ~is_last_node]), names=["node", "root"]
        )
    yield pa.record_batch(list(carryover), names=["node", "root"])


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every ``node`` has exactly one edge and is not the root of another node."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("is_root", "end"))
    return (
        endpoints.groupBy("end")
        .agg(expr("min(is_root) = 0 and count(*) > 1 as is_open"))
        .filter("is_open")
        .count()
        == 0
    )
