"""Compute each text's set of word shingles as 64-bit hashes."""

from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stallbook.llm.buffers import (
    find_words,
    hash_words,
    lengths_to_offsets,
    local_indices,
    splitmix64,
    utf8_bytes,
)

_IS_WORD_BYTE = np.array([byte not in b" \t\n\v\f\r" for byte in range(256)])


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of shingle hashes, deduplicated and sorted within each text, and the count per text.

    Words are delimited by ASCII whitespace, and only ASCII letters are lowercased. A text with fewer than ``width``
    words yields a single shingle, and a text with no words yields none.
    """
    data, offsets = utf8_bytes(pc.ascii_lower(texts))
    starts, lengths, word_offsets = find_words(_IS_WORD_BYTE.take(data), offsets)
    word_hashes = np.append(hash_words(data, starts, lengths), np.uint64(0))
    word_counts = np.diff(word_offsets)
    counts = np.maximum(word_counts - width + 1, word_counts > 0)
    positions = local_indices(counts)
    first_word = np.repeat(word_offsets[:-1], counts) + positions
    text_end = np.repeat(word_offsets[1:], counts)
    hashes = np.zeros(len(first_word), np.uint64)
    for step in range(width):
        hashes = splitmix64(
            hashes
            + word_hashes[np.where(first_word + step < text_end, first_word + step, -1)]
        )

    shingles = hashes.view(np.int64)
    shingle_offsets = lengths_to_offsets(counts)
    for text_shingles in np.split(shingles, shingle_offsets[1:-1]):
        text_shingles.sort()
    is_first_occurrence = (positions == 0) | (shingles != np.roll(shingles, 1))
    return shingles[is_first_occurrence], np.diff(
        lengths_to_offsets(is_first_occurrence)[shingle_offsets]
    )


def hash_shingle_sets(shingles: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Return a 128-bit digest of each set produced by ``compute_shingle_sets``."""
    shingle_sets = np.split(shingles, np.cumsum(sizes)[:-1])
    return pa.array(
        [blake2b(shingle_set, digest_size=16).digest() for shingle_set in shingle_sets],
        pa.binary(),
    )
