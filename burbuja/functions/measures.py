"""Null-safe sums and ratios for reports. Sums ignore nulls, and an empty sum is zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(38,2)"


def null_to_zero(value: Column | str) -> Column:
    """Replace null with zero."""
    return F.coalesce(value, F.lit(0))


def total(value: Column | str) -> Column:
    """Sum a group's non-null values, returning zero if there are none."""
    return null_to_zero(F.sum(value))


def to_money(amount: Column | str) -> Column:
    """Cast an amount to the decimal type used for reported revenue, treating null as zero."""
    return null_to_zero(amount).cast(MONEY_TYPE)


def sum_money(amount: Column | str) -> Column:
    """Sum a group's non-null amounts as an exact decimal, returning zero if there are none."""
    return to_money(F.sum(amount))


def sum_columns(*names: str) -> list[Column]:
    """Aggregate each named column with `total`, keeping its name."""
    return [total(name).alias(name) for name in names]


def safe_divide(dividend: Column | str, divisor: Column | str) -> Column:
    """Return ``dividend / divisor`` as a double, or null if ``divisor`` is zero.

    Both operands are cast first, because dividing high-precision decimals keeps only six
    decimal places.
    """
    dividend, divisor = (
        F.col(arg) if isinstance(arg, str) else arg for arg in (dividend, divisor)
    )
    return F.try_divide(dividend.cast("double"), divisor.cast("double"))
