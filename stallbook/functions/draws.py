"""Deterministic pseudo-random values generated by hashing a row's columns.

Unlike ``rand()``, the results are stable across repartitioning and task retries. ``salt`` is a
comma-separated list of SQL expressions, such as ``"id, 'price'"``.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import element_at, expr, lit


def draw(low: int, high: int, salt: str) -> Column:
    """Return a pseudo-random integer from ``low`` to ``high`` inclusive."""
    return expr(f"{low} + pmod(xxhash64({salt}), {high - low + 1})")


def random_amount(low: int, high: int, salt: str) -> Column:
    """Return a pseudo-random amount with two decimal places, from ``low`` to ``high`` inclusive."""
    return draw(low * 100, high * 100, salt) * expr("0.01")


def random_choice(values: Sequence[str], salt: str) -> Column:
    """Return a pseudo-random element of ``values``; repeat a value to increase its weight."""
    return element_at(lit(list(values)), draw(1, len(values), salt).cast("int"))
