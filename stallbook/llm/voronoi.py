"""Voronoi partitioning by Jaccard distance: the task-local part of the metric-space similarity join.

A *cell* joins its resident sets (the build side) with its probe sets. Splitting a cell assigns each resident to its
nearest pivot. If a probe is within radius r of a resident, by the triangle inequality it is at most 2r farther from
that resident's pivot than from its own nearest pivot, so it is replicated to every region in that *window*.
Each ordered pair of sets is therefore compared in exactly one region.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from stallbook.llm.buffers import lengths_to_offsets, local_indices, splitmix64
from stallbook.llm.components import find_component_roots

PIVOT_CANDIDATES = 32
_MAX_PIVOTS = 8
_LEAF_RESIDENTS = 16
_DENSE_ENTRIES = 1 << 22
_WHOLE_CORE = -1
# Tolerance added to windows so that rounding cannot drop a pair exactly at the threshold.
_EPSILON = 1e-9


class Cell:
    """A join cell over rows with ``set_id``, ``size`` and ``shingles``. Shingles unique to one set may be omitted."""

    def __init__(self, rows: pa.Table, percent: int):
        shingles = rows["shingles"].combine_chunks()
        dict_encoded = shingles.flatten().dictionary_encode()
        self.percent = percent
        self.radius = 1 - percent / 100
        self.ids = rows["set_id"].to_numpy()
        self._sizes = rows["size"].to_numpy()
        self._codes = dict_encoded.indices.to_numpy()
        self._vocabulary = len(dict_encoded.dictionary)
        self._lengths = shingles.value_lengths().to_numpy()
        self._offsets = lengths_to_offsets(self._lengths)

    def links(self, residents: np.ndarray, probes: np.ndarray) -> Iterator[np.ndarray]:
        """Yield (resident, probe) row pairs that meet the threshold, recursing while a split halves the probes."""
        pivots = self.choose_pivots(residents)
        resident_distances = self.distances(residents, pivots)
        probe_distances = self.distances(probes, pivots)
        nearest_pivot = resident_distances.argmin(axis=1)
        in_window = self.windows(probe_distances)
        for region in np.unique(nearest_pivot):
            max_distance = (
                resident_distances[nearest_pivot == region, region].max()
                + self.radius
                + _EPSILON
            )
            region_residents = residents[nearest_pivot == region]
            region_probes = probes[
                in_window[:, region] & (probe_distances[:, region] <= max_distance)
            ]
            if len(region_residents) > _LEAF_RESIDENTS and 2 * len(
                region_probes
            ) <= len(probes):
                yield from self.links(region_residents, region_probes)
            else:
                resident, probe = np.nonzero(
                    self.reach(region_residents, region_probes, 2 * self.percent)
                )
                yield np.array([region_residents[resident], region_probes[probe]])

    def choose_pivots(self, rows: np.ndarray) -> np.ndarray:
        """Select pivots from a hash-based sample by farthest-first traversal, starting from the medoid.

        Pivots closer than twice the radius would share all their windows, so they must be much farther apart.
        """
        candidates = rows[
            np.argsort(splitmix64(self.ids[rows].view(np.uint64)))[:PIVOT_CANDIDATES]
        ]
        distances = self.distances(candidates, candidates)
        np.fill_diagonal(distances, 0)
        selected = [distances.sum(axis=1).argmin()]
        while (
            len(selected) < _MAX_PIVOTS
            and (min_distances := distances[selected].min(axis=0)).max()
            > 0.5 + self.radius
        ):
            selected.append(min_distances.argmax())
        return candidates[selected]

    def windows(self, distances: np.ndarray) -> np.ndarray:
        """Given row-to-pivot distances, return a mask of the regions that may hold a set within each row's radius."""
        return (
            distances
            <= distances.min(axis=1, keepdims=True) + 2 * self.radius + _EPSILON
        )

    def distances(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the pairwise Jaccard distances between the left and right rows."""
        intersection, union = self._overlaps(left, right)
        return 1 - intersection / union

    def reach(
        self, left: np.ndarray, right: np.ndarray, half_percent: int
    ) -> np.ndarray:
        """Check whether each pair's similarity is at least ``half_percent`` / 200, using integer arithmetic."""
        intersection, union = self._overlaps(left, right)
        return 200 * intersection >= half_percent * union

    def _overlaps(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute intersection and union sizes by multiplying binary matrices of the shingles common to both sides."""
        sides = [self._entries(left), self._entries(right)]
        is_common = np.logical_and(
            *(np.bincount(codes, minlength=self._vocabulary) for _, codes in sides)
        )
        code_to_column = np.where(is_common, np.cumsum(is_common) - 1, -1)
        num_columns = np.count_nonzero(is_common)
        intersection = np.zeros((len(left), len(right)), np.int64)
        block_size = _DENSE_ENTRIES // max(*intersection.shape, 1)
        for start in range(0, num_columns, block_size):
            matrices = [
                np.zeros((rows, min(block_size, num_columns - start)), np.float32)
                for rows in intersection.shape
            ]
            for matrix, (rows, codes) in zip(matrices, sides):
                column = code_to_column[codes] - start
                in_block = (column >= 0) & (column < block_size)
                matrix[rows[in_block], column[in_block]] = 1
            intersection += (matrices[0] @ matrices[1].T).astype(np.int64)
        return intersection, self._sizes[left, None] + self._sizes[right] - intersection

    def _entries(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        lengths = self._lengths[rows]
        codes = self._codes[
            np.repeat(self._offsets[rows], lengths) + local_indices(lengths)
        ]
        return np.repeat(np.arange(len(rows)), lengths), codes


def split_chunk(rows: pa.Table, percent: int, core_half_percent: int) -> pa.Table:
    """Replicate one chunk of a large cell to the regions of the pivots selected from its ``is_candidate`` rows.

    Every chunk of a cell receives the same candidates and therefore selects the same pivots. A row is in a region's
    ``core`` if its similarity to the pivot is at least ``core_half_percent`` / 200.
    """
    cell = Cell(rows, percent)
    is_candidate = rows["is_candidate"].to_numpy()
    pivots = cell.choose_pivots(np.flatnonzero(is_candidate))
    members = np.flatnonzero(~is_candidate)
    distances = cell.distances(members, pivots)
    member, region = np.nonzero(cell.windows(distances))
    replicas = rows.take(members[member])
    updated_columns = {
        "cell": pa.array(
            [f"{rows['cell'][0]}/{index}" for index in range(len(pivots))]
        ).take(region),
        "resident": replicas["resident"].to_numpy()
        & (distances.argmin(axis=1)[member] == region),
        "core": cell.reach(members, pivots, core_half_percent)[member, region],
    }
    return pa.table(
        {
            name: updated_columns.get(name, replicas[name])
            for name in replicas.column_names
        }
    )


def expand_core(rows: pa.Table, percent: int) -> pa.Table:
    """Return the non-core rows, setting ``core`` on those that are transitively connected to the core."""
    is_core = rows["core"].to_numpy()
    non_core = np.flatnonzero(~is_core)
    edges = (
        Cell(rows, percent).links(non_core, np.arange(len(rows)))
        if len(non_core)
        else ()
    )
    pairs = np.hstack([np.empty((2, 0), np.int64), *edges])
    nodes, roots = find_component_roots(*np.where(is_core[pairs], _WHOLE_CORE, pairs))
    is_connected = pa.array(np.isin(non_core, nodes[roots == _WHOLE_CORE]))
    return rows.take(non_core).set_column(
        rows.column_names.index("core"), "core", is_connected
    )


def find_cell_components(rows: pa.Table, percent: int) -> pa.Table:
    """Return each matched set's component root (smallest set id) and matching document count within the cell.

    The matched pairs themselves stay local to the task.
    """
    cell = Cell(rows, percent)
    residents, probes = (
        np.flatnonzero(rows[role].to_numpy()) for role in ("resident", "probe")
    )
    pairs = np.hstack(
        [
            np.empty((2, 0), np.int64),
            *(cell.links(residents, probes) if len(residents) else ()),
        ]
    )
    resident, probe = pairs[:, cell.ids[pairs[0]] != cell.ids[pairs[1]]]
    nodes, roots = find_component_roots(cell.ids[resident], cell.ids[probe])
    match_counts = np.bincount(
        np.searchsorted(nodes, cell.ids[probe]),
        rows["copies"].to_numpy()[resident],
        len(nodes),
    )
    return pa.table(
        {"set_id": nodes, "root": roots, "links": match_counts.astype(np.int64)}
    )
