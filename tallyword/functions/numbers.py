"""Monetary sums, means and percentages. Amounts stay decimal throughout, so totals are exact."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, try_divide, try_mod

from tallyword.functions.columns import ColumnOrName, as_column

MONEY_TYPE = "decimal(38,2)"


def money_sum(amount: ColumnOrName) -> Column:
    """Return the exact sum of a group, or null if it has no non-null values."""
    return F.sum(amount).cast(MONEY_TYPE)


def safe_divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return the unrounded quotient, or null if the divisor is 0."""
    return try_divide(as_column(dividend).cast("double"), divisor)


def mean(amount: ColumnOrName) -> Column:
    """Return the unrounded mean of a group. Spark's `avg` would round a decimal mean to six places."""
    return safe_divide(F.sum(amount), count(amount))


def rounded_ratio(
    dividend: ColumnOrName, divisor: ColumnOrName, factor: int = 1
) -> Column:
    """Return `factor * dividend / divisor` rounded half away from zero to two places, or null if the divisor is 0.

    Spark rounds a decimal quotient before `round` is applied, and this double rounding can turn 0.0049999996 into
    0.01. Truncating the quotient to three decimal places first makes the division exact.
    """
    scaled_dividend = as_column(dividend).cast("decimal(28,2)") * (1000 * factor)
    decimal_divisor = as_column(divisor).cast("decimal(28,2)")
    truncated = (
        try_divide(
            scaled_dividend - try_mod(scaled_dividend, decimal_divisor), decimal_divisor
        )
        / 1000
    )
    return F.round(truncated, 2).cast(MONEY_TYPE)


def rounded_mean(amount: ColumnOrName) -> Column:
    """Return the mean of a group, rounded to two decimal places."""
    return rounded_ratio(F.sum(amount), count(amount))


def percentage(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return `part` as a percentage of `total`, rounded to two decimal places, or null if `total` is 0."""
    return rounded_ratio(part, total, factor=100)


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))
