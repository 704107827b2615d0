"""Store intermediate results in the cluster's shared checkpoint directory so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from stallbook.sources.files import ManagedFolder

CHECKPOINT_DIR = "spark.checkpoint.dir"
_CODEC = "spark.sql.parquet.compression.codec"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path under ``spark.checkpoint.dir``, valid until the application or scratch scope ends."""
    return f"{_scope.get() or _get_session_folder(spark, _get_checkpoint_dir(spark))}/{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized inside the block on exit, so long-running jobs do not accumulate files."""
    folder = ManagedFolder(
        spark, _get_session_folder(spark, _get_checkpoint_dir(spark))
    )
    token = _scope.set(folder.path)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def materialize(
    rows: DataFrame, spark: SparkSession | None = None, partition_by: str | None = None
) -> DataFrame:
    """Write ``rows`` to scratch space and read them back in ``spark`` or their own session, truncating lineage.

    Uses Parquet rather than ``checkpoint()`` so that downstream steps can prune columns and
    Spark has accurate size statistics when choosing between a broadcast and a shuffle join.
    """
    spark = spark or rows.sparkSession
    path = scratch_path(spark)
    write_parquet(rows, path, partition_by)
    return spark.read.schema(rows.schema).parquet(path)


def write_parquet(
    rows: DataFrame,
    path: str,
    partition_by: str | None = None,
    codec: str | None = None,
) -> None:
    """Write ``rows`` as Parquet to ``path``, which must not already exist."""
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.parquet(path, partitionBy=partition_by, compression=codec)


def write_compact(rows: DataFrame, path: str) -> None:
    """Write a full table or report as Parquet, compressed with Zstandard unless the session sets a codec."""
    write_parquet(rows, path, codec=rows.sparkSession.conf.get(_CODEC, None) or "zstd")


def _get_checkpoint_dir(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError(f"set {CHECKPOINT_DIR} to a folder that all executors share")
    return tempfile.gettempdir()


@cache
def _get_session_folder(spark: SparkSession, checkpoint_dir: str) -> str:
    folder = ManagedFolder(spark, checkpoint_dir, prefix="stallbook-")
    folder.remove_on_exit()
    return folder.path
