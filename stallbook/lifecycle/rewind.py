"""Rollback and replay, so that late-arriving stock requests are applied in ``seq`` order.

Only the affected stock row is rolled back, and only to the late request's ``seq``. Processed requests with a higher
``seq`` are then replayed after it. Rows that change as a result are deleted from the stored tables and reinserted.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from stallbook.lifecycle.outcomes import OUTCOMES_TABLE, read_request_log, pending
from stallbook.operators.joins import attach, union_by_name
from stallbook.sources.changes import Append, Change, Delete
from stallbook.sources.requests import filter_by_action
from stallbook.sources.schemas import LEDGER_SCHEMAS, STOCK_KEY, conform_to_schema
from stallbook.sources.scratch import materialize
from stallbook.sources.shop import Shop


@dataclass(frozen=True)
class Rewind:
    """An action's pending requests (``new``) and the stored outcomes to roll back before applying them (``undone``).

    ``sized_by`` has a row for each new or undone request and is cheap to count.
    """

    action: str
    new: DataFrame
    undone: DataFrame
    sized_by: DataFrame
    is_needed: bool = False

    @classmethod
    def of(cls, shop: Shop, action: str) -> "Rewind":
        """Find pending requests and the outcomes to roll back, reading from the earliest pending ``seq`` onward."""
        new_requests = pending(shop, action)
        raw_keys = read_request_log(shop, action).select(*STOCK_KEY)
        if not shop.has_changed(OUTCOMES_TABLE):
            return cls(action, new_requests, shop[OUTCOMES_TABLE], raw_keys)
        new_requests = materialize(new_requests)
        (min_seq,) = new_requests.select(F.min("seq")).first()
        later_outcomes = (
            shop.onward(OUTCOMES_TABLE, new_requests)
            .filter(f"action = '{action}'")
            .filter(col("seq") > min_seq)
        )
        min_seq_by_key = new_requests.groupBy(*STOCK_KEY).agg(
            F.min("seq").alias("_start")
        )
        undone = materialize(
            attach(later_outcomes, min_seq_by_key, STOCK_KEY)
            .filter("seq > _start")
            .drop("_start")
        )
        if undone.isEmpty():
            return cls(action, new_requests, undone.limit(0), raw_keys)
        return cls(
            action,
            new_requests,
            undone,
            raw_keys.union(undone.select(*STOCK_KEY)),
            is_needed=True,
        )

    @property
    def requests(self) -> DataFrame:
        """All requests to process: the new ones and those being replayed."""
        return union_by_name([self.new, filter_by_action(self.undone, self.action)])

    def corrected(
        self, append: Append, existing: DataFrame, key_cols: Sequence[str]
    ) -> list[Change]:
        """Build the changes that replace the ``existing`` ledger rows of undone requests with the rows of ``append``."""
        if not self.is_needed:
            return [append]
        before, after = (
            conform_to_schema(df, LEDGER_SCHEMAS[append.table])
            for df in (existing, append.rows)
        )
        stale_keys = before.subtract(after).select(*key_cols)
        return [
            Delete(append.table, stale_keys),
            Append(append.table, after.subtract(before)),
        ]

    def noted(self) -> list[Change]:
        """Build the append, if any, that logs each late request with the highest ``seq`` processed for its stock key."""
        if not self.is_needed:
            return []
        max_seq_by_key = self.undone.groupBy(*STOCK_KEY).agg(
            F.max("seq").alias("handled_after")
        )
        return [
            Append(
                "late_requests",
                attach(self.new, max_seq_by_key, STOCK_KEY).filter(
                    "seq < handled_after"
                ),
            )
        ]
