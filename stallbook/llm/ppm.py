"""Byte-level prediction by partial matching (PPM), with escape method C and full exclusion.

A *gram* is a byte and its ``order`` preceding bytes, packed into an integer with the most recent byte least
significant. The context tree is stored level by level in sorted arrays to allow vectorized lookups.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

MAX_ORDER = 6
_ALPHABET_SIZE = 256
_WINDOW_BYTES = 1 << 21


@dataclass(frozen=True)
class ContextLevel:
    """All contexts of a given length and their next-byte counts."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    # Per context: the number of distinct next bytes, and the total count of those bytes in the parent context.
    variety: np.ndarray
    total_in_parent: np.ndarray


def gram_windows(
    data: np.ndarray, offsets: np.ndarray, order: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (start offset, grams) for each bounded-size window of ``data``, with one gram per byte.

    Contexts do not cross text boundaries. They are padded with 0xFF, which never occurs in UTF-8.
    """
    padded = np.concatenate([np.zeros(order, np.uint8), data])
    for start in range(0, len(data), _WINDOW_BYTES):
        size = min(_WINDOW_BYTES, len(data) - start)
        grams = np.zeros(size, np.int64)
        for step in range(order + 1):
            grams <<= 8
            grams |= padded[start + step : start + step + size]
        for position in range(order):
            indices = offsets[:-1] + position - start
            grams[indices[(indices >= 0) & (indices < size)]] |= _suffix_mask(
                order
            ) ^ _suffix_mask(position)
        yield start, grams


def build_context_tree(
    grams: np.ndarray, counts: np.ndarray, order: int
) -> list[ContextLevel]:
    """Build one tree level per context length from 0 to ``order``, using the highest-order gram counts."""
    levels: list[ContextLevel] = []
    for depth in range(order + 1):
        level_grams, gram_indices = np.unique(
            grams & _suffix_mask(depth), return_inverse=True
        )
        level_counts = np.bincount(gram_indices, counts)
        contexts, context_indices, num_symbols = np.unique(
            level_grams >> 8, return_inverse=True, return_counts=True
        )
        parent_counts = np.ones(len(level_grams))
        if levels:
            parent_counts = levels[-1].counts[
                np.searchsorted(levels[-1].grams, level_grams & _suffix_mask(depth - 1))
            ]
        totals = np.bincount(context_indices, level_counts)
        levels.append(
            ContextLevel(
                level_grams,
                level_counts,
                contexts,
                totals,
                num_symbols,
                np.bincount(context_indices, parent_counts),
            )
        )
    return levels


def code_lengths(tree: list[ContextLevel], grams: np.ndarray) -> np.ndarray:
    """Compute the ideal code length in bits for the last byte of each gram, without updating the tree.

    Coding starts at the longest known context. If the byte was never seen in that context, the escape cost is added
    and the coder backs off to the next shorter context, excluding bytes already ruled out. The final fallback is a
    uniform distribution over the remaining bytes.
    """
    bits = np.zeros(len(grams))
    pending = np.arange(len(grams))
    excluded_total, num_excluded = np.zeros((2, len(grams)))
    for depth in reversed(range(len(tree))):
        level = tree[depth]
        suffixes = grams[pending] & _suffix_mask(depth)
        context_indices, context_found = _search_sorted(level.contexts, suffixes >> 8)
        gram_indices, gram_found = _search_sorted(level.grams, suffixes)
        num_symbols = level.variety[context_indices] * context_found - num_excluded
        weight = np.where(gram_found, level.counts[gram_indices], num_symbols)
        has_symbols = num_symbols > 0
        bits[pending[has_symbols]] -= np.log2(
            weight[has_symbols]
            / (level.totals[context_indices] - excluded_total + num_symbols)[
                has_symbols
            ]
        )
        pending = pending[~gram_found]
        excluded_total = (level.total_in_parent[context_indices] * context_found)[
            ~gram_found
        ]
        num_excluded = (level.variety[context_indices] * context_found)[~gram_found]
    bits[pending] += np.log2(_ALPHABET_SIZE - num_excluded)
    return bits


def _suffix_mask(depth: int) -> int:
    return (1 << 8 * (depth + 1)) - 1


def _search_sorted(
    sorted_array: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(np.searchsorted(sorted_array, values), len(sorted_array) - 1)
    return indices, sorted_array[indices] == values
