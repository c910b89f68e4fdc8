"""Strict text-to-value parsers built from Spark's own expressions.

Every parser returns NULL for text it does not accept instead of raising, so
the same plan runs with ANSI mode on or off. They only use built-in
expressions, so they stay inside whole-stage code generation.

Numbers go through ``bigint`` casts (decimal parsing from text is several
times slower), decimals are built by a multiplication that fits in a long,
and dates are checked with integer arithmetic on their year, month and day
digits rather than with a date-time formatter.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# An optional sign followed by ASCII digits only; Java's [0-9] never matches
# full-width or Arabic-Indic digits.
SIGNED_DIGITS = r"\A[+-]?[0-9]+\z"


def strip_blanks(text: Column) -> Column:
    """Remove surrounding blanks (spaces) and nothing else."""
    return F.trim(text)


def strict_integer(text: Column) -> Column:
    """Parse text as a bigint: blanks around, an optional sign, ASCII digits.

    Anything else (``'42.0'``, ``'C42'``, an empty or all-blank field, a
    value outside the bigint range) becomes NULL.
    """
    stripped = strip_blanks(text)
    return F.when(stripped.rlike(SIGNED_DIGITS), stripped.try_cast("bigint"))


def strict_scaled_decimal(text: Column, scale: int, precision: int = 18) -> Column:
    """Parse an integer with ``scale`` implied decimals into an exact decimal.

    ``'00048000'`` with scale 2 is 480.00. The integer is parsed as a bigint
    (far faster than parsing a decimal) and multiplied by ``10**-scale``.
    Integers of up to ``precision - scale - 1`` digits (15 for the default)
    are multiplied on a long; only longer ones take the slower way over a
    wide decimal. Values beyond ``precision`` digits give NULL.
    """
    digits = precision - scale - 1
    number = strict_integer(text)
    factor = F.lit(Decimal(1).scaleb(-scale))
    usual = (number.try_cast(DecimalType(digits, 0)) * factor).cast(DecimalType(precision, scale))
    return F.coalesce(usual, (number.cast(DecimalType(20, 0)) * factor).try_cast(DecimalType(precision, scale)))


def _date_shape(date_format: str) -> str:
    """Regex accepting exactly the digit layout of a yyyy/MM/dd pattern."""
    parts = []
    for ch in date_format:
        if ch in "yMd":
            parts.append("[0-9]")
        else:
            parts.append("\\" + ch if not ch.isalnum() else ch)
    return r"\A" + "".join(parts) + r"\z"


def _field_span(date_format: str, letters: str) -> tuple[int, int]:
    start = date_format.index(letters)
    return start + 1, len(letters)


def days_in_month(year: Column, month: Column) -> Column:
    """Days in a month of the proleptic Gregorian calendar (month 1-12)."""
    leap = ((year % 4) == 0) & (((year % 100) != 0) | ((year % 400) == 0))
    return (
        F.when(month == 2, F.when(leap, F.lit(29)).otherwise(F.lit(28)))
        .when(month.isin(4, 6, 9, 11), F.lit(30))
        .otherwise(F.lit(31))
    )


def strict_date(text: Column, date_format: str) -> Column:
    """Parse text as a date only when it matches ``date_format`` digit for digit.

    ``date_format`` is made of ``yyyy``, ``MM``, ``dd`` and literal
    separators (``yyyyMMdd``, ``yyyy-MM-dd``). Blanks, non-ASCII digits and
    impossible calendar dates (``20230231``, any day of year 0) give NULL.
    """
    shape = text.rlike(_date_shape(date_format))
    parts = {}
    for letters in ("yyyy", "MM", "dd"):
        start, width = _field_span(date_format, letters)
        parts[letters] = F.substring(text, start, width).try_cast("int")
    year, month, day = parts["yyyy"], parts["MM"], parts["dd"]
    valid = shape & (year >= 1) & month.between(1, 12) & (day >= 1) & (day <= days_in_month(year, month))
    return F.when(valid, F.make_date(year, month, day))
