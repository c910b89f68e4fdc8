"""Quartiles, the interquartile upper fence and the outlier check.

Exact quartiles are the values at 1-based rank ``ceil(p * n)`` of the sorted
non-NULL amounts, found from counts per amount (see ``ranks``).

Approximate quartiles come from mergeable KLL sketches, which take one pass and
bounded memory. Sketches are merged in two steps, so no task meets all of them,
and inputs with fewer amounts than a sketch holds give exact quartiles.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StructField, StructType

from tillroll.operators.enrich import ENRICH_SALES_SQL
from tillroll.operators.ranks import values_at_ranks
from tillroll.operators.records import LOAD_SALES_SQL

QUARTILES = (0.25, 0.75)
# Sketches are first merged in this many groups.
MERGE_GROUPS = 64
DEFAULT_K = 1.5
DEFAULT_RANK_ERROR = 0.001

FENCE_SCHEMA = StructType(
    [
        StructField("n", LongType()),
        StructField("q1", DecimalType(18, 2)),
        StructField("q3", DecimalType(18, 2)),
        StructField("iqr", DecimalType(18, 2)),
        StructField("upper_fence", DecimalType(38, 3)),
    ]
)


def target_rank(p: float, n: int) -> int:
    """1-based rank ``ceil(p * n)``, at least 1, computed exactly."""
    return max(1, math.ceil(Fraction(str(p)) * n))


def exact_quantiles(values: DataFrame, column: str, probabilities: Sequence[float]):
    """Exact values at rank ``ceil(p * n)`` of the non-NULL values in ``column``.

    Returns ``(n, [value | None, ...])``; the values are NULL when n is 0.
    """
    present = values.select(column).where(F.col(column).isNotNull())
    n, found = values_at_ranks(present, column, lambda n: [target_rank(p, n) for p in probabilities])
    return n, found or [None] * len(probabilities)


def fence_values(n: int, q1, q3, k: float):
    """``(iqr, upper_fence)`` exactly from the chosen quartiles; NULL when n is 0."""
    if n == 0 or q1 is None or q3 is None:
        return None, None
    iqr = q3 - q1
    return iqr, q3 + Decimal(str(k)) * iqr


def fence_frame(spark: SparkSession, n: int, q1, q3, k: float) -> DataFrame:
    """One-row ``n, q1, q3, iqr, upper_fence`` table (the fence shown to three decimals)."""
    iqr, fence = fence_values(n, q1, q3, k)
    if fence is not None:
        fence = fence.quantize(Decimal("0.001"), rounding=ROUND_HALF_UP)
    return spark.createDataFrame([(n, q1, q3, iqr, fence)], FENCE_SCHEMA)


def above_fence(sales: DataFrame, n: int, q1, q3, k: float, column: str = "amount") -> DataFrame:
    """Rows strictly above the upper fence; none when n or the IQR is 0."""
    iqr, fence = fence_values(n, q1, q3, k)
    if iqr is None or iqr == 0:
        return sales.where(F.lit(False))
    return sales.where(F.col(column) > F.lit(fence))


@dataclass
class Fence:
    """Quartiles and fence of one column, computed once and reused."""

    n: int
    q1: Decimal | None
    q3: Decimal | None
    k: float

    @property
    def iqr(self):
        return fence_values(self.n, self.q1, self.q3, self.k)[0]

    @property
    def upper(self):
        return fence_values(self.n, self.q1, self.q3, self.k)[1]

    def frame(self, spark: SparkSession) -> DataFrame:
        return fence_frame(spark, self.n, self.q1, self.q3, self.k)

    def outliers(self, sales: DataFrame, column: str = "amount") -> DataFrame:
        return above_fence(sales, self.n, self.q1, self.q3, self.k, column)


def exact_fence(sales: DataFrame, k: float = DEFAULT_K, column: str = "amount") -> Fence:
    """Exact quartiles of ``column`` and the fence ``q3 + k * iqr``."""
    n, (q1, q3) = exact_quantiles(sales, column, QUARTILES)
    return Fence(n, q1, q3, k)


def sketch_accuracy(rank_error: float) -> int:
    """The size parameter of a KLL sketch whose usual rank error is a quarter of ``rank_error``.

    That leaves the chance of an error beyond ``rank_error`` far below one in a
    billion. The usual error of a sketch of size k is 2.296 / k ** 0.9723.
    """
    return min(65_535, max(200, math.ceil((4 * 2.296 / rank_error) ** (1 / 0.9723))))


def sketched_quartiles(sketch: Column, n: Column) -> tuple[Column, Column]:
    """Both quartiles of a sketch of amounts in cents, as decimals; NULL when ``n`` is 0."""
    cent = F.lit(Decimal("0.01"))

    def at(p: float) -> Column:
        found = F.when(n > 0, F.kll_sketch_get_quantile_bigint(sketch, F.lit(p)))
        return (found.cast(DecimalType(15, 0)) * cent).cast(DecimalType(18, 2))

    return at(QUARTILES[0]), at(QUARTILES[1])


def in_cents(amount: Column) -> Column:
    return (amount * 100).cast("bigint")


def approx_fence(sales: DataFrame, k: float = DEFAULT_K, rank_error: float = DEFAULT_RANK_ERROR, column: str = "amount") -> Fence:
    """Quartiles within ``rank_error * n`` ranks, from bounded-memory sketches in one pass; exact ``n``."""
    size = F.lit(sketch_accuracy(rank_error))
    cents = sales.select(in_cents(F.col(column)).alias("cents")).where("cents IS NOT NULL")
    group = F.pmod(F.spark_partition_id(), F.lit(MERGE_GROUPS)).alias("part")
    parts = cents.groupBy(group).agg(F.count("cents").alias("n"), F.kll_sketch_agg_bigint("cents", size).alias("sketch"))
    merged = parts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.kll_merge_agg_bigint("sketch", size).alias("sketch"))
    return Fence(*merged.select("n", *sketched_quartiles(F.col("sketch"), F.col("n"))).first(), k)


IQR_FENCE_SQL = f"""
WITH a AS (SELECT amount FROM ({LOAD_SALES_SQL}) WHERE amount IS NOT NULL),
n AS (SELECT count(*) AS n FROM a),
r AS (SELECT amount, row_number() OVER (ORDER BY amount) AS rn FROM a),
q AS (SELECT
  (SELECT amount FROM r, n WHERE rn = greatest(1, ceil(0.25 * n.n))) AS q1,
  (SELECT amount FROM r, n WHERE rn = greatest(1, ceil(0.75 * n.n))) AS q3)
SELECT n.n, q.q1, q.q3, CAST(q.q3 - q.q1 AS DECIMAL(18, 2)) AS iqr,
  CAST(q.q3 + 1.5 * (q.q3 - q.q1) AS DECIMAL(38, 3)) AS upper_fence
FROM n, q
"""

IQR_OUTLIERS_SQL = f"""
SELECT s.* FROM ({LOAD_SALES_SQL}) s, ({IQR_FENCE_SQL}) f
WHERE f.n > 0 AND f.iqr <> 0 AND s.amount > f.upper_fence
"""

OUTLIER_SALES_DETAIL_SQL = f"""
SELECT e.* FROM ({ENRICH_SALES_SQL}) e, ({IQR_FENCE_SQL}) f
WHERE f.n > 0 AND f.iqr <> 0 AND e.amount > f.upper_fence
"""
