"""Exact money arithmetic for amounts exported as 32-bit floats.

Amounts are summed as 64-bit integer cents. This is exact, independent of row order, and much
cheaper than using decimals, which appear only in the final reports.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, expr, lit, signum, when

# Marks an amount that is too large for any report. Negated for negative overflow.
OVERFLOW_SENTINEL = 2**63 - 1


def is_finite(amount: Column) -> Column:
    """Check whether an amount is finite: false for NaN and infinities, null for null."""
    return F.abs(amount) < float("inf")


def cents(amount: Column) -> Column:
    """Convert a float amount to integer cents, rounding half away from zero; null if not finite.

    A float times 100 is exactly representable as a double, so there is no intermediate rounding.
    """
    offset_cents = amount.cast("double") * 100 + signum(amount) * 0.5
    return when(is_finite(amount), offset_cents.cast("long"))


def unchecked_cents(amount: Column) -> Column:
    """Like :func:`cents`, but return a signed ``OVERFLOW_SENTINEL`` instead of failing on overflow.

    The error is deferred because the row may be filtered out later. Aggregate these values with
    :func:`sum_cents`, then pass them to :func:`fail_on_overflow` or :func:`from_cents`.
    """
    overflows = is_finite(amount) & (F.abs(amount) >= 9e16)
    return when(overflows, signum(amount).cast("long") * OVERFLOW_SENTINEL).otherwise(
        cents(amount)
    )


def sum_cents(column: str) -> Column:
    """Sum unchecked cents, returning 0 if there are no non-null values.

    Return ``OVERFLOW_SENTINEL`` (possibly negated) if the sum or any input overflowed.
    """
    return expr(
        f"CASE WHEN max({column}) IS NULL THEN 0 WHEN max({column}) = {OVERFLOW_SENTINEL} THEN {OVERFLOW_SENTINEL} "
        f"WHEN min({column}) = -{OVERFLOW_SENTINEL} THEN -{OVERFLOW_SENTINEL} "
        f"ELSE coalesce(try_sum({column}), {OVERFLOW_SENTINEL}) END AS {column}"
    )


def fail_on_overflow(column: str) -> Column:
    """Return the cents unchanged, failing the job on an ``OVERFLOW_SENTINEL`` of either sign."""
    error_sql = "raise_error('an amount is too large to be counted in cents')"
    return expr(
        f"if({column} IN ({OVERFLOW_SENTINEL}, -{OVERFLOW_SENTINEL}), {error_sql}, {column})"
    )


def wide_cents(amount: Column) -> Column:
    """Like :func:`cents`, but return a double, for amounts that may overflow a 64-bit integer."""
    return F.round(amount.cast("double") * 100)


def from_cents(amount_cents: Column) -> Column:
    """Convert integer cents to a ``decimal(18,2)`` amount, failing the job on overflow."""
    return (amount_cents.cast("decimal(18,0)") * lit(Decimal("0.01"))).cast(
        "decimal(18,2)"
    )


def sum_or_zero(values: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce(F.sum(values), lit(0))


def rounded_mean_amount(amount: Column) -> Column:
    """Average the amounts, rounding both the inputs and the result to cents.

    Integer sums are exact in a double up to 2^53, so a mean that falls on half a cent is rounded
    the same way regardless of partitioning.
    """
    return F.round(avg(wide_cents(amount))) / 100
