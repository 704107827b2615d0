"""Flat NumPy text buffers for vectorized kernels that process batches of documents."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Batches = Iterator[pa.RecordBatch]
Kernel = Callable[[pa.Array], Sequence[pa.Array | np.ndarray]]
RecordMapper = Callable[[dict], Iterable[dict]]

CHUNK_BYTES = 1 << 20
_WORDS_PER_SLAB = 1 << 15
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_texts(
    df: DataFrame,
    kernel_factory: Callable[[], Kernel],
    output_ddl: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Replace the ``text`` column with the ``output_ddl`` columns, computed by a kernel with one result per row.

    The kernel is created once per task and receives chunks of about ``chunk_bytes``. Texts are never split.
    """
    schema = StructType([*df.drop("text").schema, *StructType.fromDDL(output_ddl)])

    def apply_kernel(batches: Batches) -> Batches:
        kernel = kernel_factory()
        for batch in batches:
            for chunk in chunk_slices(batch["text"], chunk_bytes):
                passthrough_cols = batch[chunk].drop_columns("text").columns
                yield pa.record_batch(
                    [*passthrough_cols, *kernel(batch["text"][chunk])],
                    names=schema.names,
                )

    return map_batches(df, apply_kernel, schema)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow`` over rows of long texts while limiting memory usage outside the JVM heap.

    Both the JVM and Python hold several copies of a batch, so the batch size is capped unless the session sets its own
    limit. Workers are reused across tasks, so each releases its cached allocator memory when a task finishes.
    """
    if df.sparkSession.conf.get(_BATCH_BYTES_CONF, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_CONF, "8m")

    def process_partition(batches: Batches) -> Batches:
        yield from func(batches)
        release_memory()

    return df.mapInArrow(process_partition, schema)


def release_memory() -> None:
    """Release memory cached by the Arrow and NumPy allocators to the operating system."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_records(
    df: DataFrame, mapper_factory: Callable[[], RecordMapper], output_ddl: str
) -> DataFrame:
    """Flat-map each row, as a dict, through a mapper, keeping only the columns in ``output_ddl``.

    The mapper is created once per task and processes the task's rows in order.
    """
    schema = to_arrow_schema(StructType.fromDDL(output_ddl))

    def apply_mapper(batches: Batches) -> Batches:
        mapper = mapper_factory()
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [result for row in batch.to_pylist() for result in mapper(row)], schema
            )

    return map_batches(df, apply_mapper, output_ddl)


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return consecutive slices of ``texts``, each at most ``chunk_bytes`` in size excluding its first text."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    chunk_starts = np.unique(end_offsets // chunk_bytes, return_index=True)[1].tolist()
    return [
        slice(start, stop)
        for start, stop in zip(chunk_starts, [*chunk_starts[1:], len(texts)])
    ]


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their boundary offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def find_words(
    is_word_byte: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts and lengths of the runs of word bytes, and each text's offset into those arrays."""
    continues_word = np.zeros(len(is_word_byte) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    inclusive_ends = np.flatnonzero(is_word_byte & ~continues_word[1:])
    return starts, inclusive_ends - starts + 1, np.searchsorted(starts, offsets)


def hash_words(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte range by summing the hashes of its (position, byte) pairs."""
    hashes = np.empty(len(starts), np.uint64)
    for chunk_start in range(0, len(starts), _WORDS_PER_SLAB):
        chunk = slice(chunk_start, chunk_start + _WORDS_PER_SLAB)
        positions = local_indices(lengths[chunk])
        symbols = ((positions + 1) << 8) | data[
            np.repeat(starts[chunk], lengths[chunk]) + positions
        ]
        hashes[chunk] = np.add.reduceat(
            splitmix64(symbols.view(np.uint64)), lengths_to_offsets(lengths[chunk])[:-1]
        )
    return hashes


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets in the flattened array, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def local_indices(lengths: np.ndarray) -> np.ndarray:
    """Return each element's index within its own list, for concatenated lists of the given lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )
