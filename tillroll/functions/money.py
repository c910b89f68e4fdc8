"""Exact money arithmetic on decimals.

Sums are kept as ``decimal(38, s)`` so they never round, at any partitioning.
Averages are rounded half away from zero from the exact sum and count with
integer division, never from an intermediate decimal quotient: Spark's
decimal division keeps only six decimals, which double-rounds some means of
very large groups.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

TOTAL_TYPE = DecimalType(38, 2)
MEAN_TYPE = DecimalType(18, 2)


def exact_total(amount: Column, scale: int = 2) -> Column:
    """Sum of non-NULL amounts as ``decimal(38, scale)``; NULL when there are none."""
    return F.sum(amount).cast(DecimalType(38, scale))


def rounded_mean(total: Column, count: Column, scale: int = 2) -> Column:
    """``total / count`` rounded half away from zero to ``scale`` decimals.

    ``total`` is an exact decimal with ``scale`` decimals and ``count`` the
    number of values summed. In units of ``10**-scale`` the mean is
    ``sign(s) * floor((2|s| + n) / 2n)``, computed with integral division.
    NULL when ``count`` is 0 or ``total`` is NULL.
    """
    units = (total * F.lit(10**scale)).cast(DecimalType(38, 0))
    magnitude = F.call_function("div", F.abs(units) * F.lit(2) + count, count * F.lit(2))
    signed = F.when(units < 0, -magnitude).otherwise(magnitude)
    mean = (signed.cast(DecimalType(38, 0)) / F.lit(10**scale)).cast(DecimalType(18, scale))
    return F.when((count > 0) & total.isNotNull(), mean)


# Integer amounts are summed as two bigints: the part above 2**20 and the
# rest. The rest is below 2**20, so its sum fits a bigint for up to about
# 8.8e12 values per group; the upper part of an amount field of a few digits
# is tiny. Both sums stay on longs, where a decimal sum past 18 digits falls
# back to BigDecimal arithmetic for every row.
SPLIT_BITS = 20


def split_units(units: Column) -> tuple[Column, Column]:
    """``(hi, lo)`` with ``units = hi * 2**20 + lo`` and ``0 <= lo < 2**20``."""
    hi = F.shiftright(units, SPLIT_BITS)
    lo = units - F.shiftleft(hi, SPLIT_BITS)
    return hi, lo


def joined_total(hi_sum: Column, lo_sum: Column, scale: int = 2) -> Column:
    """The exact ``decimal(38, scale)`` total from the sums of the two parts; NULL when both are."""
    units = hi_sum.cast(DecimalType(38, 0)) * F.lit(1 << SPLIT_BITS) + lo_sum.cast(DecimalType(38, 0))
    return (units * F.lit(Decimal(1).scaleb(-scale))).cast(DecimalType(38, scale))
