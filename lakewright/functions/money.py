"""Exact monetary arithmetic on doubles. Amounts are summed as integer cents, so totals don't depend on row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, rint, when

# Below this amount, a double has ample precision to distinguish adjacent cent values.
MAX_EXACT_AMOUNT = 1e12


def to_cents(column: str) -> Column:
    """Convert an amount to integer cents, rounding half away from zero.

    Nearly all amounts are already whole cents. Only the rest fall back to the much slower decimal cast.
    """
    amount = col(column)
    cents = rint(amount * 100)
    is_exact = (cents / 100 == amount) & (F.abs(amount) < MAX_EXACT_AMOUNT)
    return when(is_exact, cents.cast("bigint")).otherwise(
        (amount.cast("decimal(18,2)") * 100).cast("bigint")
    )


def from_cents(cents: Column, precision: int = 28) -> Column:
    """Convert integer cents to a decimal amount with scale 2."""
    return (cents * expr("0.01BD")).cast(f"decimal({precision},2)")


def exact_sum(column: str) -> Column:
    """Sum the amounts after rounding each to the cent. Returns null if there are no non-null amounts."""
    return from_cents(F.sum(to_cents(column)))
