"""Buffer an out-of-order log stream so that it is processed in ``seq`` order.

A request that has been assigned an order id cannot be reprocessed. Instead of rolling back for a late request, the
stream buffers the most recent requests to give it time to arrive. The buffer is a stored table, committed atomically
with the effects of the released requests, so a restart neither loses nor duplicates requests.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from stallbook.operators.joins import union_by_name
from stallbook.replay.job import filter_unprocessed_requests
from stallbook.session import small_broadcasts
from stallbook.sources.changes import Append, Change, Replace
from stallbook.sources.scratch import scratch_scope
from stallbook.sources.shop import Shop
from stallbook.streaming.runner import (
    StreamSpec,
    StreamOptions,
    read_table_stream,
    run_streams,
)


@dataclass(frozen=True)
class OrderedLog:
    """A log table, the ``plan`` that processes it, and its ledgers of processed, buffered and late requests."""

    table: str
    plan: Callable[[Shop, DataFrame], list[Change]]
    outcomes: str
    held: str
    late: str

    def run(self, shop: Shop, pace: StreamOptions, lateness: int, drain: bool) -> None:
        """Process the log as a stream. If ``drain`` is set, flush the buffered requests when the stream ends."""
        if lateness < 0:
            raise ValueError("lateness must not be negative")
        log_stream = read_table_stream(shop, self.table, pace)
        plan_batch = partial(self.admit, shop, lateness=lateness)
        run_streams(
            shop,
            pace,
            StreamSpec(
                self.table,
                log_stream,
                plan_batch,
                scope_for=partial(_replay_settings, shop),
            ),
        )
        if drain and not shop[self.held].isEmpty():
            with scratch_scope(shop.spark), small_broadcasts(shop.spark):
                shop.commit(self.admit(shop, shop[self.held].limit(0), lateness=0))

    def admit(self, shop: Shop, batch: DataFrame, lateness: int) -> list[Change]:
        """Return changes that process requests at least ``lateness`` below the max ``seq`` seen and buffer the rest.

        At most ``lateness`` requests are buffered. Buffering cannot help a request once a higher ``seq`` has been
        processed, so it is processed immediately and recorded as late with the highest ``seq`` processed before it.
        """
        has_buffer = shop.has_changed(self.held)
        pending = filter_unprocessed_requests(
            shop,
            union_by_name([batch, shop[self.held]]) if has_buffer else batch,
            self.outcomes,
        )
        min_seq, max_seq = pending.select(F.min("seq"), F.max("seq")).first()
        if min_seq is None:
            return [Replace(self.held, pending)] if has_buffer else []
        max_processed_seq = self._highest_handled(shop, pending, above=min_seq)
        cutoff_seq = (
            max_seq - lateness
            if max_processed_seq is None
            else max(max_seq - lateness, max_processed_seq)
        )
        if cutoff_seq < min_seq:
            return [Replace(self.held, pending.distinct())]

        changes = self.plan(shop, pending.filter(col("seq") <= cutoff_seq))
        if has_buffer or cutoff_seq < max_seq:
            changes.append(
                Replace(self.held, pending.filter(col("seq") > cutoff_seq).distinct())
            )
        if max_processed_seq is not None:
            late_requests = pending.filter(
                col("seq") < max_processed_seq
            ).dropDuplicates(["seq"])
            changes.append(
                Append(
                    self.late,
                    late_requests.withColumn("handled_after", lit(max_processed_seq)),
                )
            )
        return changes

    def _highest_handled(
        self, shop: Shop, pending: DataFrame, above: int
    ) -> int | None:
        if not shop.has_changed(self.outcomes):
            return None
        return (
            shop.onward(self.outcomes, pending)
            .filter(col("seq") > above)
            .select(F.max("seq"))
            .first()[0]
        )


@contextmanager
def _replay_settings(shop: Shop, batch: DataFrame) -> Iterator[None]:
    # A micro-batch uses the stream's cloned SparkSession, and joins are planned in both sessions.
    with small_broadcasts(shop.spark), small_broadcasts(batch.sparkSession):
        yield
