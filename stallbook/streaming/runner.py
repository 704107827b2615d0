"""Read exported tables as streams and commit each micro-batch exactly once."""

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager, ExitStack, nullcontext
from dataclasses import dataclass
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame

from stallbook.session import defaulting
from stallbook.sources.changes import Change
from stallbook.sources.increments import read_lookup_partitions
from stallbook.sources.schemas import EXPORT_SCHEMAS, LOOKUP_COPIES, to_ddl
from stallbook.sources.scratch import materialize, scratch_scope
from stallbook.sources.shop import Shop
from stallbook.streaming.retention import RetentionPolicy

# State can never be evicted, so RocksDB stores it on executor disk instead of the heap, with bounded memory usage.
# Changelog checkpointing writes only the state that each micro-batch changed.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


@dataclass(frozen=True)
class StreamOptions:
    """Batch size, trigger and retention options for a stream.

    ``files_per_batch`` limits the size of a micro-batch. With a trigger ``interval``, such as ``"1 minute"``,
    the job polls for new files until it is stopped; otherwise it processes the available data and exits. Files
    written by the running job are deleted once none of the last ``keep_versions`` commits references them.
    """

    files_per_batch: int | None = None
    interval: str | None = None
    keep_versions: int = 100


DEFAULT_STREAM_OPTIONS = StreamOptions()


def read_table_stream(shop: Shop, table: str, pace: StreamOptions) -> DataFrame:
    """Read an exported table as a file stream, or return the stream supplied to the shop for that table."""
    if table in shop.frames:
        return shop.frames[table]
    reader = shop.spark.readStream.schema(to_ddl(EXPORT_SCHEMAS[table]))
    if pace.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", pace.files_per_batch)
    # The file source accepts a single file only as a glob pattern; the same pattern also matches a folder.
    folder, name = shop.path(table).rsplit("/", 1)
    return reader.parquet(f"{folder}/{{{name}}}")


def read_static_side(
    shop: Shop, stream_name: str, lookup_copy: str, keys: DataFrame
) -> DataFrame:
    """Read the static side of a stream-static join, covering the rows that match ``keys``.

    The first micro-batch is usually a full backlog, so it joins the source table directly. The lookup copy is built
    for the second, and from then on only the relevant partitions are read.
    """
    return (
        read_lookup_partitions(shop, lookup_copy, keys)
        if stream_name in shop.store.marks
        else shop[LOOKUP_COPIES[lookup_copy]]
    )


@dataclass(frozen=True)
class StreamSpec:
    """A stream and the changes to apply for each micro-batch. ``name`` identifies it across restarts.

    A micro-batch's changes are computed and written inside ``scope_for(batch)``.
    """

    name: str
    stream: DataFrame
    changes_for: Callable[[DataFrame], Sequence[Change]]
    is_aggregate: bool = False
    scope_for: Callable[[DataFrame], AbstractContextManager] = nullcontext


def run_streams(shop: Shop, pace: StreamOptions, *specs: StreamSpec) -> None:
    """Run the streams from their checkpoints and commit the changes for each micro-batch.

    The batch ID is committed atomically with its changes, so a batch that Spark retries after a
    failure is detected and skipped. Aggregations emit only updated rows.
    """
    write_lock = Lock()
    retention = RetentionPolicy(pace.keep_versions)

    def commit_batch(spec: StreamSpec, batch_df: DataFrame, batch_id: int) -> None:
        with write_lock, scratch_scope(shop.spark), spec.scope_for(batch_df):
            # An aggregation saves its state as it runs, so it must be fully evaluated exactly once, even on a retry.
            input_df = (
                materialize(batch_df, shop.spark) if spec.is_aggregate else batch_df
            )
            if batch_id > shop.store.marks.get(spec.name, -1):
                draft = shop.stage(spec.changes_for(input_df))
                draft.publish({spec.name: batch_id})
                retention.note(draft)

    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    with ExitStack() as stack:
        queries = []
        for spec in specs:
            writer = (
                spec.stream.writeStream.outputMode("update")
                .foreachBatch(partial(commit_batch, spec))
                .trigger(**trigger)
            )
            with defaulting(
                spec.stream.sparkSession,
                ROCKSDB_STATE_CONF if spec.is_aggregate else {},
            ):
                queries.append(
                    writer.start(
                        checkpointLocation=f"{shop.store.root}/_streams/{spec.name}"
                    )
                )
            stack.callback(queries[-1].stop)
        # Poll the queries round-robin so that a failure in any of them fails the job.
        while queries:
            queries = [query for query in queries if not query.awaitTermination(1)]
