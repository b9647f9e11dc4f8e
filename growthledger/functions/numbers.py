"""Money, totals and ratios. Undefined results are null, never NaN, infinity or an error."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    expr,
    floor,
    greatest,
    lit,
    when,
    zeroifnull,
)

from growthledger.functions.columns import ColumnOrName, as_column

MONEY = "decimal(18,2)"
_MAX_LONG = 2**63 - 1


def to_money(amount: ColumnOrName) -> Column:
    """Cast an amount to two decimal places, rounding half away from zero."""
    return as_column(amount).cast(MONEY)


def to_cents(amount: ColumnOrName) -> Column:
    """Convert a monetary amount to integer cents."""
    return (as_column(amount) * 100).cast("long")


def from_cents(cents: ColumnOrName) -> Column:
    """Convert integer cents to a monetary amount."""
    return to_money(as_column(cents) * expr("0.01BD"))


def total(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Sum ``amount`` over rows matching ``where``; return 0 if there are no non-null values."""
    return zeroifnull(
        F.sum(amount if where is None else when(where, as_column(amount)))
    )


def sum_money(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Sum monetary amounts using :func:`total`.

    Sums integer cents because Spark widens a decimal sum beyond what fits in 64 bits.
    """
    return from_cents(total(to_cents(amount), where))


def finite_or_null(value: ColumnOrName) -> Column:
    """Cast the value to double, returning null for NaN or infinity."""
    number = as_column(value).cast("double")
    # Spark orders NaN above infinity, so one comparison rules out both.
    return when(F.abs(number) < math.inf, number)


def zero_if_below(value: ColumnOrName, threshold: float) -> Column:
    """Replace values of magnitude below ``threshold`` with 0 to suppress floating-point noise."""
    return when(F.abs(value) < threshold, 0.0).otherwise(as_column(value))


def integer_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating towards zero."""
    return call_function("div", as_column(dividend), lit(divisor))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the unrounded ratio as a double; null unless the denominator is positive."""
    denominator = as_column(denominator).cast("double")
    return when(denominator > 0, as_column(numerator) / denominator)


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, scale: int = 1
) -> Column:
    """Round ``scale * numerator / denominator`` to two decimals; null unless ``denominator > 0``.

    Both operands are counts or monetary amounts. Rounding is exact: 201/200 gives 1.01, which
    binary floating point would round incorrectly.
    """
    denominator = as_column(denominator)
    return when(
        denominator > 0, _divide_to_two_places(as_column(numerator), denominator, scale)
    )


def percent_change(current: ColumnOrName, previous: ColumnOrName) -> Column:
    """Return the percent change to two decimals; null if ``previous`` is null or 0.

    A negative baseline keeps its sign: going from -50 to 100 is a change of -300%.
    """
    previous = as_column(previous)
    return when(
        previous != 0,
        _divide_to_two_places(as_column(current) - previous, previous, 100),
    )


def percent_of_previous(amount: ColumnOrName, previous: ColumnOrName) -> Column:
    """Return ``amount`` as a percent of ``previous`` to two decimals; 0 unless ``previous > 0``."""
    amount = as_column(amount)
    previous = as_column(previous)
    needs_division = (previous > 0) & ~amount.eqNullSafe(0)
    return to_money(
        when(needs_division, _divide_to_two_places(amount, previous, 100)).otherwise(0)
    )


def rise(current: ColumnOrName, previous: ColumnOrName) -> Column:
    """Return the increase from ``previous``; 0 if there is none or either value is null."""
    return to_money(greatest(as_column(current) - as_column(previous), lit(0)))


def fall(current: ColumnOrName, previous: ColumnOrName) -> Column:
    """Return the decrease as a positive amount; 0 if there is none or either value is null."""
    return rise(previous, current)


def band(value: ColumnOrName, width: int) -> Column:
    """Return the lower bound of the value's bucket: with width 10, 37 gives 30 and -1 gives -10."""
    return (floor(as_column(value) / width) * width).try_cast("int")


def _divide_to_two_places(numerator: Column, denominator: Column, scale: int) -> Column:
    # Truncating the quotient to three decimals keeps enough precision to round exactly to two.
    factor = 1000 * scale
    overflow_limit = _MAX_LONG // factor
    # Integer division is several times faster, so cast counts to decimal only to avoid overflow.
    fast_quotient = integer_divide(numerator * expr(f"{factor}L"), denominator)
    decimal_quotient = integer_divide(
        numerator.cast("decimal(28,2)") * factor, denominator
    )
    thousandths = when(
        numerator.between(-overflow_limit, overflow_limit), fast_quotient
    ).otherwise(decimal_quotient)
    return to_money(thousandths * expr("0.001BD"))
