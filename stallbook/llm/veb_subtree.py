"""An aligned Merkle subtree stored as a flat array of digests in van Emde Boas layout.

The tree is split at half its height. The top half is stored first, followed by each bottom subtree, all laid out
recursively. The layout is cache-oblivious: a leaf-to-root path touches few pages or cache lines of any size.

A parent is the SHA-256 of its children's digests as lowercase hex. The last node of a level may have only one child.
"""

from hashlib import sha256

import numpy as np

DIGEST_BYTES = 32
_PAIR_CHARACTERS = 4 * DIGEST_BYTES


def address(height: int, depth: int, index: np.ndarray) -> np.ndarray:
    """Return the array addresses of nodes, given their ``depth`` below the root and ``index`` from the left."""
    levels = height + 1
    addresses = np.zeros_like(index)
    while levels > 1:
        top_levels = levels // 2
        if depth < top_levels:
            levels = top_levels
        else:
            levels = levels - top_levels
            depth = depth - top_levels
            addresses = (
                addresses + (2**top_levels - 1) + (index >> depth) * (2**levels - 1)
            )
            index = index & (2**depth - 1)
    return addresses


def build(leaves: bytes, height: int) -> bytes:
    """Build a subtree from up to ``2 ** height`` concatenated digests. The root comes first; missing nodes are zero."""
    nodes = np.zeros((2 ** (height + 1) - 1, DIGEST_BYTES), np.uint8)

    def store_level(digests: bytes, depth: int) -> np.ndarray:
        addresses = address(height, depth, np.arange(len(digests) // DIGEST_BYTES))
        nodes[addresses] = np.frombuffer(digests, np.uint8).reshape(-1, DIGEST_BYTES)
        return addresses

    children = store_level(leaves, height)
    for depth in reversed(range(height)):
        hex_digests = nodes[children].tobytes().hex().encode()
        pairs = (
            hex_digests[start : start + _PAIR_CHARACTERS]
            for start in range(0, len(hex_digests), _PAIR_CHARACTERS)
        )
        children = store_level(b"".join(sha256(pair).digest() for pair in pairs), depth)
    return nodes.tobytes()


def get_sibling_addresses(
    height: int, width: int, leaf_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sibling addresses along each leaf's path to the root, and whether each sibling is on the left.

    ``width`` is the number of leaves in the subtree. A missing sibling has the address -1.
    """
    addresses = np.empty((len(leaf_indices), height), np.int64)
    for level in range(height):
        sibling = (leaf_indices >> level) ^ 1
        addresses[:, level] = np.where(
            sibling << level < width, address(height, height - level, sibling), -1
        )
    return addresses, (leaf_indices[:, None] >> np.arange(height)) % 2 == 1
