"""Column expressions for monetary amounts and ratios.

Line revenue is rounded once, to two decimal places. Amounts are then summed as integer hundredths, so
totals do not depend on row order or partitioning.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, rint, try_divide

# Amounts at or above this threshold overflow a 64-bit integer in hundredths and are excluded from sums.
AMOUNT_OVERFLOW_THRESHOLD = 2**63 / 100


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def line_amount(quantity: Column, unit_price: Column) -> Column:
    """Multiply quantity by unit price in double precision and round half-even to two decimal places."""
    return rint(quantity * unit_price * 100) / 100


def to_hundredths(amount: Column | str) -> Column:
    """Convert a rounded amount to integer hundredths. The result is exact up to 10^13 and null on 64-bit overflow."""
    return rint(_to_column(amount) * 100).try_cast("long")


def exact_total(amount: Column | str = "revenue") -> Column:
    """Aggregate rounded amounts into an exact sum, returning 0 if there are no non-null values."""
    return coalesce(F.sum(to_hundredths(amount)), lit(0)) / 100


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 if there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator`` as an unrounded percentage of ``denominator``, or null if the denominator is 0."""
    return try_divide(_to_column(numerator) * 100.0, _to_column(denominator))


def _exact_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    return try_divide(
        _to_column(numerator).cast("decimal(20,0)"),
        _to_column(denominator).cast("decimal(20,0)"),
    )


def rounded_percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio of two counts as a percentage, or null if ``denominator`` is 0.

    Uses decimal arithmetic for exact half-up rounding to one decimal place.
    """
    return F.round(_exact_ratio(_to_column(numerator) * 100, denominator), 1).cast(
        "double"
    )


def rounded_mean(total: Column | str, count: Column | str) -> Column:
    """Divide a total amount by a count, returning null if ``count`` is 0.

    Uses decimal arithmetic for exact half-up rounding to two decimal places.
    """
    return F.round(_exact_ratio(to_hundredths(total), count)).cast("double") / 100
