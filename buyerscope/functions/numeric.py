"""Arithmetic and aggregates whose results do not depend on how rows are partitioned."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    call_function,
    count,
    lit,
    mode,
    pmod,
    shiftrightunsigned,
    try_divide,
    xxhash64,
)

MONEY_TYPE = "decimal(18,2)"


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide exactly by a positive divisor, rounding towards negative infinity."""
    divisor = lit(divisor)
    return call_function("div", dividend - pmod(dividend, divisor), divisor)


def round_half_even(value: Column) -> Column:
    """Round to the nearest integer, with ties to even: 2.5 becomes 2 and 3.5 becomes 4."""
    return bround(value).cast("int")


def money_sum(amount: Column | str) -> Column:
    """Sum a monetary amount, exact to the cent."""
    return F.sum(amount).cast(MONEY_TYPE)


def money_mean(amount: Column | str) -> Column:
    """Return the mean of a monetary amount as the nearest double.

    ``avg`` on a decimal is limited to six decimal places. Whole cents are exact as doubles, so only
    the division rounds, and the mean of identical prices equals that price.
    """
    return try_divide((F.sum(amount) * 100).cast("double"), count(amount) * 100)


def most_frequent(value: Column | str) -> Column:
    """Return the mode of a categorical column, ignoring nulls. Ties go to the smallest value."""
    return mode(value, deterministic=True)


def seeded_uniform(key: Column | str, seed: int, salt: str) -> Column:
    """Return a pseudo-random value in [0, 1) determined only by the key, seed and salt.

    Unlike ``rand``, the result is stable across row order, partitioning and task retries.
    Different salts produce independent values even with the same seed.
    """
    return shiftrightunsigned(xxhash64(lit(f"{salt} {seed}"), key), 11) / float(2**53)
