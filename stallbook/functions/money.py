"""Exact money arithmetic.

Amounts are summed as integer cents: sums of 64-bit integers are exact, and far cheaper to aggregate
and shuffle than the high-precision decimals that Spark would otherwise use.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, try_divide

AMOUNT_TYPE = "decimal(10,2)"
MAX_AMOUNT = "99999999.99"
TOTAL_TYPE = "decimal(18,2)"
RATING_TYPE = "decimal(12,2)"


def cents(amount: str) -> Column:
    """Convert a decimal amount to integer cents."""
    return expr(f"cast(({amount}) * 100 as bigint)")


def line_cents(price: str = "unit_price") -> Column:
    """Return price times ``quantity`` in cents, or null if either is null."""
    return cents(price) * col("quantity")


def from_cents(amount_cents: str) -> Column:
    """Convert integer cents to a decimal total."""
    return expr(f"cast(({amount_cents}) * 0.01 as {TOTAL_TYPE})")


def safe_divide(dividend: Column, divisor: Column) -> Column:
    """Divide with a result scale of at least 18, returning null if the divisor is 0.

    Spark reduces the scale to as low as 6 when dividing a high-precision sum, so rounding the result to cents
    would cause double rounding. Casting the dividend to a lower precision first preserves the scale.
    """
    return try_divide(dividend.cast("decimal(20,2)"), divisor)


def rounded_mean(total: Column, count: Column, data_type: str = TOTAL_TYPE) -> Column:
    """Return ``total / count`` to two decimal places, rounding half away from zero."""
    return F.round(safe_divide(total, count), 2).cast(data_type)


def percentage(numerator: str, denominator: str) -> Column:
    """Return the ratio of two integers as a percentage to two decimal places, or null if ``denominator`` is 0."""
    num = f"({numerator})"
    denom = f"nullif({denominator}, 0)"
    # Integer division is several times faster, and is exact as long as it does not overflow.
    integer_expr = f"((20000 * {num} + if({num} < 0, -1, 1) * abs({denom})) div (2 * {denom})) * 0.01"
    decimal_expr = f"round(cast({num} as decimal(19,0)) / {denom}, 4) * 100"
    return expr(
        f"cast(if(abs({num}) < {10**14}, {integer_expr}, {decimal_expr}) as {TOTAL_TYPE})"
    )


def percent_of(amount: str, percent: str) -> Column:
    """Return the given percentage of an amount to the nearest cent, rounding half away from zero."""
    return expr(f"round(({amount}) * ({percent}) * 0.01, 2)")
