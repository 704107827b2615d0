"""Executor-side Arrow kernels for ``with_running_balance`` and ``with_linked_balance``.

A step adds ``delta`` to a balance if the balance is at least ``floor``, and is rejected otherwise.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

NO_FLOOR = -(2**63)

# Maximum range, in units, that a block's steps may span when building a lookup table of all its entry balances.
MAX_LOOKUP_TABLE_RANGE = 4_000_000


def walk(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Append ``balance_before`` to each row. Input must be sorted by ``keys`` and then by step order."""
    balance = 0
    for batch, group_starts in _with_group_starts(batches, keys):
        openings = batch["_opening"]
        balances = []
        for is_start, opening, floor, delta in zip(
            group_starts, _to_int_list(openings), *_extract_steps(batch)
        ):
            if is_start:
                balance = opening
            balances.append(balance)
            if balance >= floor:
                balance += delta
        balance_before = pc.if_else(
            openings.is_valid(), pa.array(balances, pa.int64()), None
        )
        yield batch.append_column("balance_before", balance_before)


def walk_linked(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str], account: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Append ``balance_before`` and ``taken``, and update ``met``. Input must be sorted by ``keys``, then step order."""
    balances, outcomes = {}, {}
    for batch, group_starts in _with_group_starts(batches, keys):
        account_keys = zip(*(batch[column].to_pylist() for column in account))
        columns = [_to_int_list(batch["floor"], NO_FLOOR), _to_int_list(batch["delta"])]
        columns += (
            batch[column].to_pylist() for column in ("opening", "label", "needs", "met")
        )
        results = []
        for is_start, account_key, floor, delta, opening, label, dependency, met in zip(
            group_starts, account_keys, *columns
        ):
            if is_start:
                balances, outcomes = {}, {}
            balance = balances.get(account_key, opening)
            met = dependency is None or outcomes.get(dependency, bool(met))
            applied = met and delta != 0 and balance is not None and balance >= floor
            if applied:
                balances[account_key] = balance + delta
            if label is not None:
                outcomes[label] = applied
            results.append((balance, applied, met))
        balance_before, applied, met = zip(*results)
        yield (
            batch.set_column(batch.schema.get_field_index("met"), "met", pa.array(met))
            .append_column("balance_before", pa.array(balance_before, pa.int64()))
            .append_column("taken", pa.array(applied))
        )


def summarize_block(
    block: pa.Table, labels: Sequence[str], position_column: str
) -> pa.Table:
    """Summarize a block of steps as one row that maps each possible entry balance to its exit balance.

    The row stores an exit curve, or the raw steps if they are more compact. That only happens when
    quantities are large relative to the number of steps.
    """
    floors, deltas = _extract_steps(block.sort_by(position_column))
    min_entry = block["_lowest"][0].as_py()
    max_entry = block["_highest"][0].as_py()
    is_narrow = max_entry - min_entry < len(deltas)
    curve = (
        simulate_exit_curve(floors, deltas, min_entry, max_entry)
        if is_narrow
        else compute_exit_curve(floors, deltas, min_entry)
    )
    is_curve = curve is not None and len(curve[0]) <= len(deltas)
    inputs, outputs = curve if is_curve else (floors, deltas)
    list_type = pa.list_(pa.int64())
    return (
        block.select(labels)
        .slice(0, 1)
        .append_column("is_curve", pa.array([is_curve]))
        .append_column("inputs", pa.array([inputs], list_type))
        .append_column("outputs", pa.array([outputs], list_type))
    )


def chain_blocks(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str], block: str
) -> Iterator[pa.RecordBatch]:
    """Compute each block's entry balance from block summaries sorted by ``keys`` and ``block``."""
    balance = None
    for batch, group_starts in _with_group_starts(batches, keys):
        entry_balances = []
        summaries = zip(
            group_starts,
            batch["_opening"],
            batch["is_curve"],
            batch["inputs"],
            batch["outputs"],
        )
        for is_start, opening, is_curve, inputs, outputs in summaries:
            if is_start:
                balance = opening.as_py()
            entry_balances.append(balance)
            if balance is not None:
                apply_block = follow_curve if is_curve.as_py() else follow_steps
                balance = apply_block(
                    balance, inputs.values.to_numpy(), outputs.values.to_numpy()
                )
        yield batch.select([*keys, block]).append_column(
            "_opening", pa.array(entry_balances, pa.int64())
        )


def simulate_exit_curve(
    floors: Sequence[int], deltas: Sequence[int], min_entry: int, max_entry: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute an exit curve by vectorized simulation over a range of entry balances.

    Unlike ``compute_exit_curve``, this supports quantities of any size. Balances that converge are
    deduplicated, which quickly shrinks the working set.
    """
    balances = np.arange(min_entry, max_entry + 1)
    balance_indices = np.arange(len(balances))
    for step_number, (floor, delta) in enumerate(zip(floors, deltas), 1):
        balances += delta * (balances >= floor)
        if step_number.bit_count() == 1:
            balances, inverse_indices = np.unique(balances, return_inverse=True)
            balance_indices = inverse_indices[balance_indices]
    return _find_breakpoints(balances[balance_indices], min_entry)


def compute_exit_curve(
    floors: Sequence[int], deltas: Sequence[int], min_entry: int
) -> tuple[np.ndarray, np.ndarray] | None:
    """Return the breakpoints of the function from a block's entry balance (at least ``min_entry``) to its exit balance.

    A lookup table is built from the last step backwards. Prepending an unconditional step only shifts
    the table. Prepending a deduction of q duplicates the q entries just below its floor, since
    balances at or above the floor decrease by q while those below it are unchanged. The table is a
    gap buffer with the gap at the most recent floor, so each duplication is one short copy.

    Different entry balances converge quickly once steps are rejected, and otherwise keep a constant offset,
    so the function is piecewise linear with few breakpoints.

    Returns None if the required range exceeds ``MAX_LOOKUP_TABLE_RANGE``.
    """
    max_abs_floor = max(
        (abs(floor) for floor in floors if floor != NO_FLOOR), default=0
    )
    span = sum(map(abs, deltas)) + max_abs_floor + 1
    if span > MAX_LOOKUP_TABLE_RANGE:
        return None
    table = np.arange(-span, 2 * span + 1, dtype=np.int32)
    first_entry = -span
    gap_start = 2 * span + 1
    gap_end = len(table)
    for floor, delta in zip(reversed(floors), reversed(deltas)):
        if floor == NO_FLOOR or delta == 0:
            first_entry -= delta
            continue
        floor_index = floor - first_entry
        gap_size = gap_end - gap_start
        if floor_index < gap_start:
            table[floor_index + gap_size : gap_end] = table[floor_index:gap_start]
        else:
            table[gap_start:floor_index] = table[gap_end : floor_index + gap_size]
        table[floor_index : floor_index - delta] = table[
            floor_index + delta : floor_index
        ]
        gap_start = floor_index - delta
        gap_end = floor_index + gap_size
    exits = np.concatenate([table[:gap_start], table[gap_end:]])
    start = min(max(min_entry - first_entry, 0), len(exits) - 1)
    return _find_breakpoints(exits[start:], first_entry + start)


def follow_curve(balance: int, entries: np.ndarray, exits: np.ndarray) -> int:
    """Interpolate the exit balance from an exit curve, extrapolating with slope 1 outside its range."""
    clamped = min(max(balance, int(entries[0])), int(entries[-1]))
    return round(float(np.interp(clamped, entries, exits))) + balance - clamped


def follow_steps(balance: int, floors: np.ndarray, deltas: np.ndarray) -> int:
    """Apply the steps sequentially and return the final balance."""
    for floor, delta in zip(floors.tolist(), deltas.tolist()):
        if balance >= floor:
            balance += delta
    return balance


def _find_breakpoints(
    exits: np.ndarray, first_entry: int
) -> tuple[np.ndarray, np.ndarray]:
    breakpoints = np.unique(
        [0, *(np.flatnonzero(np.diff(exits, 2)) + 1), len(exits) - 1]
    )
    return breakpoints + first_entry, exits[breakpoints].astype(np.int64)


def _extract_steps(rows: pa.RecordBatch | pa.Table) -> tuple[list[int], list[int]]:
    return _to_int_list(rows["_floor"], NO_FLOOR), _to_int_list(rows["_delta"])


def _to_int_list(column: pa.Array, default: int = 0) -> list[int]:
    return column.fill_null(default).to_numpy().tolist()


def _with_group_starts(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, list[bool]]]:
    last_key = None
    for batch in filter(len, batches):
        group_starts = np.zeros(len(batch), bool)
        group_starts[0] = last_key != [batch[key][0].as_py() for key in keys]
        for key in keys:
            current = batch[key][1:]
            previous = batch[key][:-1]
            changed = pc.coalesce(
                pc.not_equal(current, previous),
                pc.xor(current.is_null(), previous.is_null()),
            )
            group_starts[1:] |= changed.to_numpy(zero_copy_only=False)
        last_key = [batch[key][-1].as_py() for key in keys]
        yield batch, group_starts.tolist()
