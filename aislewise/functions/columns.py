"""Scalar expressions: dates, text, money and strict number parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money is summed as an exact decimal with two places, so a total does not
# depend on the order in which partitions are combined.
MONEY = "decimal(18,2)"

# Sale dates are written day first with two-digit day and month.
DAY_FIRST_FORMAT = "dd-MM-yyyy"
_DAY_FIRST_SHAPE = r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$"

_INTEGER_TEXT = r"^[+-]?[0-9]+$"
_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c: Column | str, scale: int) -> Column:
    """Round a double half up on its decimal text: 1.005 gives 1.01.

    Spark's ``round`` on a double rounds the value's shortest decimal text,
    which is the rule the KPIs promise (``bround`` would round half even).
    """
    return F.round(_col(c), scale)


def utc_date(c: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(c)) / F.lit(86400)).cast("int"))


def day_first_date(c: Column | str) -> Column:
    """Parse ``dd-MM-yyyy`` text to a date; anything else, or an impossible
    calendar date such as 31-02-2024, gives NULL instead of failing."""
    c = _col(c)
    return F.when(is_day_first_date(c), F.try_to_date(c, DAY_FIRST_FORMAT))


def is_day_first_date(c: Column | str) -> Column:
    """True when the text is a real calendar date written ``dd-MM-yyyy``.

    NULL text gives false, so the result can be used as a filter directly.
    """
    c = _col(c)
    shaped = c.rlike(_DAY_FIRST_SHAPE) & (F.substring(c, 7, 4) != F.lit("0000"))
    return F.coalesce(shaped & F.try_to_date(c, DAY_FIRST_FORMAT).isNotNull(), F.lit(False))


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing ASCII spaces only; tabs, no-break spaces
    and case are kept."""
    return F.trim(_col(c))


def net_revenue(price: Column | str, discount_pct: Column | str, units: Column | str) -> Column:
    """``price * (1 - discount_pct / 100) * units`` in double arithmetic,
    rounded half up to cents. A NULL discount gives NULL, never zero."""
    value = _col(price) * (F.lit(1.0) - _col(discount_pct) / F.lit(100.0)) * _col(units)
    return round_half_up(value, 2)


def exact_money_sum(c: Column | str) -> Column:
    """Sum of cent-rounded money values as an exact decimal, returned as a
    double rounded to cents; NULL when every value is NULL."""
    total = F.sum(_col(c).cast(MONEY))
    return F.round(total, 2).cast("double")


def exact_mean(c: Column | str) -> Column:
    """Mean of the non-NULL values, independent of summation order: the sum
    is exact (decimal with 8 places) and divided once as a double; NULL when
    there is no value."""
    c = _col(c)
    return F.try_divide(F.sum(c.cast("decimal(30,8)")).cast("double"), F.count(c))


def strict_long(c: Column | str) -> Column:
    """Parse integer text (optional sign, digits only) to a long; any other
    text, such as ``2.0``, ``x`` or padded digits, gives NULL."""
    c = _col(c)
    return F.when(c.rlike(_INTEGER_TEXT), c.try_cast("bigint"))


def strict_int(c: Column | str) -> Column:
    """As :func:`strict_long`, for a 32-bit integer; overflow gives NULL."""
    c = _col(c)
    return F.when(c.rlike(_INTEGER_TEXT), c.try_cast("int"))


def strict_double(c: Column | str) -> Column:
    """Parse decimal-number text (digits, optional point and exponent) to a
    double; words such as ``NaN`` or padded numbers give NULL."""
    c = _col(c)
    return F.when(c.rlike(_DECIMAL_TEXT), c.try_cast("double"))
