"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the corpus directory, which also contains the
labels and the benchmark. Its output is written as Parquet to the shared checkpoint directory and read by the next.

In every stage, text is never truncated, null text is treated as empty, and empty input produces empty output.
Extra columns pass through to the last stage regardless of their names. Duplicate rows are processed identically,
except that the near-duplicate stage keeps only one of them.
"""

from pyspark.sql import DataFrame, SparkSession

from stallbook.llm.corpus import read_table
from stallbook.llm.decontamination import drop_contaminated, find_overlaps
from stallbook.llm.jaccard_join import drop_near_duplicates
from stallbook.llm.queries import packed_pieces
from stallbook.llm.secret_scan import redact_secrets, scan_secrets
from stallbook.llm.toxicity import drop_toxic, train_toxicity_model
from stallbook.sources.scratch import scratch_path, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity classifier trained on ``labels``; null text is treated as empty."""
    return drop_toxic(
        docs, train_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest id per group; documents with no words are all kept."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from ``benchmark``; those with null or empty text are kept."""
    return drop_contaminated(
        docs, find_overlaps(docs, read_table(spark, sf_dir, "benchmark"))
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials other than widely copied examples; all documents are kept, even those with null text."""
    return redact_secrets(docs, scan_secrets(docs), length_col="n_chars")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids and sequence position of each document chunk; null text is treated as empty."""
    return packed_pieces(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = scratch_path(spark)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
