"""Tests that block summaries produce exactly the same balances as applying the steps sequentially."""

from random import Random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from stallbook.operators.balance_kernels import (
    MAX_LOOKUP_TABLE_RANGE,
    NO_FLOOR,
    compute_exit_curve,
    follow_curve,
    follow_steps,
    summarize_block,
    simulate_exit_curve,
    walk,
)

free_steps = st.tuples(st.just(NO_FLOOR), st.integers(-9, 9))
floored_steps = st.tuples(st.integers(-12, 12), st.integers(-9, 0))


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(free_steps | floored_steps, min_size=1, max_size=25),
    st.integers(-300, 300),
)
def test_exit_curve_matches_sequential_steps(steps, min_balance):
    floors, deltas = zip(*steps)
    curve = compute_exit_curve(floors, deltas, min_balance)
    for entry_balance in [*range(min_balance, 310), 10**12]:
        assert follow_curve(entry_balance, *curve) == follow_steps(
            entry_balance, np.array(floors), np.array(deltas)
        )


def test_exit_curve_is_much_smaller_than_high_contention_block():
    rng = Random(0)
    deltas = [rng.choice([-1, 1]) * rng.randint(1, 30) for _ in range(50_000)]
    entry_balances, _ = compute_exit_curve(
        [-delta if delta < 0 else NO_FLOOR for delta in deltas], deltas, 0
    )
    assert len(entry_balances) < len(deltas) / 20


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(free_steps | floored_steps, min_size=1, max_size=40),
    st.integers(-30, 30),
    st.integers(0, 30),
)
def test_simulated_exit_curve_matches_sequential_steps_within_range(
    steps, min_balance, range_width
):
    floors, deltas = zip(*steps)
    curve = simulate_exit_curve(floors, deltas, min_balance, min_balance + range_width)
    for entry_balance in range(min_balance, min_balance + range_width + 1):
        assert follow_curve(entry_balance, *curve) == follow_steps(
            entry_balance, np.array(floors), np.array(deltas)
        )


def test_summary_size_is_bounded_by_balance_range_for_full_block_of_large_quantities():
    rng = Random(0)
    deltas = np.array(
        [rng.choice([-1, -1, 1]) * rng.randint(1, 10_000) for _ in range(65_536)]
    )
    floors = np.where(deltas < 0, -deltas, NO_FLOOR)
    zeros = np.zeros(len(deltas), np.int64)
    steps = {"at": range(len(deltas)), "_floor": floors, "_delta": deltas}
    block = pa.table(steps | {"_lowest": zeros, "_highest": zeros + 9999})
    (summary,) = summarize_block(block, ["at"], "at").to_pylist()
    assert summary["is_curve"] and len(summary["inputs"]) <= 10_000
    assert follow_curve(1234, summary["inputs"], summary["outputs"]) == follow_steps(
        1234, floors, deltas
    )


def test_exit_curve_is_none_when_quantities_are_too_large_for_lookup_table():
    assert (
        compute_exit_curve([MAX_LOOKUP_TABLE_RANGE], [-MAX_LOOKUP_TABLE_RANGE], 0)
        is None
    )


def test_walk_carries_balance_across_batches_and_resets_per_group():
    steps = pa.table(
        {
            "key": [None, None, 1, 1, 1, 2, 3],
            "_opening": [9, 9, 5, 5, 5, None, 1],
            "_floor": [None, None, 4, 3, 1, 1, 1],
            "_delta": [1, 1, -4, -3, -1, -1, -1],
        }
    )
    for batch_size in (1, 3, 7):
        result = pa.Table.from_batches(
            walk(iter(steps.to_batches(batch_size)), ["key"])
        )
        assert result["balance_before"].to_pylist() == [9, 10, 5, 1, 1, None, 1]
