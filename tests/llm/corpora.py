"""Helpers for building synthetic documents."""

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = "size count score words row cell set_id digest text_hash text_key shard lane length kept spans label".split()
_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, lang[, source]]) tuples, adding n_chars and ``CONFLICTING_COLUMNS``."""
    table = pa.Table.from_pylist(
        [dict(zip(_SCHEMA.names, row)) for row in rows], _SCHEMA
    )
    docs = (
        spark.createDataFrame(table)
        .coalesce(2)
        .withColumn("n_chars", length("text").cast("bigint"))
    )
    return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))


def generate_text(seed: object, num_words: int) -> str:
    """Generate seeded random text of synthetic words mixed with English stop words."""
    rng = random.Random(str(seed))
    random_words = (
        "".join(rng.choices("abcdeilmnorstu", k=rng.randint(3, 8)))
        for _ in range(num_words)
    )
    return " ".join(
        rng.choice(["the", "of", "and"]) if rng.random() < 0.2 else word
        for word in random_words
    )


def replace_words(text: str, positions: Iterable[int], tag: object = "") -> str:
    """Replace the words at the given positions with placeholder tokens."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"edit{tag}x{position}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Build rows with nulls in each column; empty, blank, wordless and long texts; and duplicate texts, rows and IDs."""
    return [
        (1, generate_text(1, 80), "en", "a"),
        (2, generate_text(1, 80), "en", "b"),
        (3, None, "en", "a"),
        (4, "", "en", None),
        (5, " \t\n\x0b\x0c\r ", None, "a"),
        (6, "123 456 ... !!!", "en", "a"),
        (7, generate_text(7, 60_000), "en", "a"),
        (8, generate_text(8, 70), "en", "a"),
        (8, generate_text(8, 70), "en", "a"),
        (8, generate_text(9, 70), "en", "a"),
        (None, generate_text(10, 70), None, None),
        (None, None, None, None),
        (-9, "Ünï cödé 😀 漢字\x00   end", "de", "c"),
        (2**62, "x" * 5000, "en", "c"),
    ]


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    """Convert rows to a multiset of tuples for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))
