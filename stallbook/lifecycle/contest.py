"""Allocate stock and usage-limited coupons to orders by fixed-point iteration, since each depends on the other.

Stock balances are scanned using an estimate of the coupon *cutoffs*: the ``seq`` of each coupon's last allowed use.
Each scan yields new cutoffs, and this repeats until they converge. A request depends only on earlier ones, so each pass
is correct for a longer prefix of the log, and the only fixed point is the result of sequential processing.

Only the first pass scans and writes all steps. Later passes rewrite only products with an order whose coupon
eligibility changed, and rescan them from that order onwards.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by

from stallbook.operators.joins import attach, have_same_rows, union_by_name
from stallbook.operators.ordered import OrderedGroups
from stallbook.session import run_concurrently
from stallbook.sources.schemas import STOCK_KEY
from stallbook.sources.scratch import materialize

BalanceScan = Callable[[DataFrame, DataFrame], DataFrame]

# Once more than this many passes are retained, prune those that no product references.
_MAX_PASSES = 8


@dataclass(frozen=True)
class Contest:
    """Allocation state for all stock rows, given the cutoffs in ``closings`` (``coupon_id`` and ``closes_at``).

    ``walk(steps, closings)`` scans each stock row's steps, starting from their ``state_before`` struct, and adds at
    least ``balance_before`` and ``state_after``. ``passes`` maps each pass number to its output, and ``latest``
    holds the most recent ``_pass`` for each product that was rescanned.
    """

    walk: BalanceScan
    step_columns: list[str]
    scarce: DataFrame
    closings: DataFrame
    passes: dict[int, DataFrame]
    latest: DataFrame | None = None

    @classmethod
    def settle(cls, steps: DataFrame, scan: BalanceScan) -> "Contest":
        """Solve the allocation. ``state_before`` must hold the stock row's stored state, including ``balance``."""
        demand = (
            steps.filter("viable and coupon_id is not null")
            .groupBy("coupon_id", "uses_left")
            .count()
        )
        contended_coupons = materialize(
            demand.filter("count >= uses_left").select("coupon_id")
        )
        cutoffs = _find_coupon_cutoffs(
            steps.withColumn("balance_before", col("state_before.balance")),
            contended_coupons,
        )
        return cls(
            scan,
            steps.columns,
            contended_coupons,
            cutoffs,
            {0: materialize(scan(steps, cutoffs))},
        )._agreed()

    @property
    def steps(self) -> DataFrame:
        """All scanned steps, taken from the latest pass for each product."""
        if self.latest is None:
            return self.passes[0]
        all_passes = union_by_name(
            df.withColumn("_written_in", lit(pass_id))
            for pass_id, df in self.passes.items()
        )
        current = attach(all_passes, self.latest, ["product_id"], "left").filter(
            "_written_in = coalesce(_pass, 0)"
        )
        return current.drop("_written_in", "_pass")

    def revised(self, changed_keys: DataFrame, new_steps: DataFrame) -> "Contest":
        """Replace steps matching ``changed_keys`` on ``seq`` and ``product_id`` with ``new_steps``, then re-solve."""
        unchanged_steps = self.steps.join(
            changed_keys, ["seq", "product_id"], "left_anti"
        )
        return self._walked_from(
            changed_keys, union_by_name([unchanged_steps, new_steps])
        )._agreed()

    def _agreed(self) -> "Contest":
        state = self
        while not have_same_rows(
            state.closings, cutoffs := _find_coupon_cutoffs(state.steps, self.scarce)
        ):
            cutoff_pairs = cutoffs.join(
                state.closings.withColumnRenamed("closes_at", "closed_at"),
                "coupon_id",
                "full",
            )
            orders = state.steps.filter("viable").join(cutoff_pairs, "coupon_id")
            changed_orders = orders.filter(
                "((seq > closes_at) is true) != ((seq > closed_at) is true)"
            )
            state = replace(state, closings=cutoffs)._walked_from(
                changed_orders, state.steps
            )
        return state

    def _walked_from(self, changed_keys: DataFrame, steps: DataFrame) -> "Contest":
        pass_id = max(self.passes) + 1
        columns = self.passes[0].columns
        start_seqs = materialize(
            changed_keys.groupBy("product_id").agg(F.min("seq").alias("_start"))
        )
        latest = start_seqs.select("product_id", lit(pass_id).alias("_pass"))
        if self.latest is not None:
            latest = (
                latest.union(self.latest)
                .groupBy("product_id")
                .agg(F.max("_pass").alias("_pass"))
            )
        write_tasks = [
            partial(materialize, df)
            for df in (attach(steps, start_seqs, ["product_id"]), latest)
        ]
        affected_steps, latest = run_concurrently(steps.sparkSession, write_tasks)

        prefix = affected_steps.filter("seq < _start")
        resume_states = prefix.groupBy(*STOCK_KEY).agg(
            max_by("state_after", "seq").alias("_reached")
        )
        to_rescan = attach(
            affected_steps.filter("seq >= _start").select(*self.step_columns),
            resume_states,
            STOCK_KEY,
            "left",
        )
        # Restore the stored state after the scan, since a later pass may need to restart from the beginning.
        state_columns = {
            "_stored": col("state_before"),
            "state_before": coalesce("_reached", "state_before"),
        }
        rescanned = self.walk(
            materialize(to_rescan.withColumns(state_columns)), self.closings
        )
        suffix = rescanned.withColumn("state_before", col("_stored"))
        passes = self.passes | {
            pass_id: materialize(prefix.select(*columns).union(suffix.select(*columns)))
        }
        if len(passes) > _MAX_PASSES:
            active_ids = {
                0,
                pass_id,
                *(
                    active_id
                    for (active_id,) in latest.select("_pass").distinct().collect()
                ),
            }
            passes = {active_id: passes[active_id] for active_id in sorted(active_ids)}
        return replace(self, passes=passes, latest=latest)


def _find_coupon_cutoffs(orders: DataFrame, contended_coupons: DataFrame) -> DataFrame:
    # Orders that would redeem a contended coupon if it still had uses left.
    claims = orders.filter("viable and balance_before >= quantity").join(
        contended_coupons, "coupon_id", "left_semi"
    )
    coupon_orders = orders.filter("viable and coupon_id is not null")
    uses = OrderedGroups.of(
        claims.select("coupon_id", "seq", "uses_left"),
        ["coupon_id"],
        ["seq"],
        coupon_orders,
    )
    last_uses = uses.with_row_number("use").rows.filter("use = uses_left")
    return materialize(last_uses.selectExpr("coupon_id", "seq as closes_at"))
