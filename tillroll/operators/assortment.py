"""Products in classes by the revenue they bring: A sells most, C least."""

from __future__ import annotations

from decimal import Context, Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import exact_total
from tillroll.operators.consolidation import CONSOLIDATED_SALES_SQL
from tillroll.operators.ranks import sums_from_the_top
from tillroll.sinks.work import kept_table

LIMIT_A, LIMIT_B = 80, 95


def product_abc(sales: DataFrame, limit_a: float = LIMIT_A, limit_b: float = LIMIT_B) -> DataFrame:
    """Per product: ``total_sales``, ``cumulative_share`` in percent and ``abc_class``.

    The share is that of all products selling at least as much. The class
    depends on the share of those that sell more: below ``limit_a`` percent it
    is A, below ``limit_b`` B. So the best seller is always in A, and equal
    totals share a class. Products without positive revenue are in C.
    """
    totals = sales.where("product_id IS NOT NULL").groupBy("product_id").agg(exact_total(F.col("amount")).alias("total_sales"))
    totals = kept_table(totals, "product-totals")
    earning = totals.where("total_sales > 0")
    whole = earning.agg(exact_total(F.col("total_sales"))).first()[0]
    if whole is None:
        return totals.select("*", F.lit(None).cast("double").alias("cumulative_share"), F.lit("C").alias("abc_class"))

    def below(limit: float):
        return F.col("above") < F.lit(Context(prec=38).multiply(whole, Decimal(str(limit)).scaleb(-2)))

    sums = sums_from_the_top(earning, "total_sales")
    share = F.coalesce(F.col("upto").cast("double") / F.lit(float(whole)), F.lit(1.0)) * 100
    return totals.join(sums, F.col("value") == F.col("total_sales"), "left").select(
        "product_id",
        "total_sales",
        F.when(F.col("total_sales").isNotNull(), share).alias("cumulative_share"),
        F.when(below(limit_a), "A").when(below(limit_b), "B").otherwise("C").alias("abc_class"),
    )


PRODUCT_ABC_SQL = f"""
WITH totals AS (
  SELECT product_id, CAST(sum(amount) AS DECIMAL(38, 2)) AS total_sales
  FROM ({CONSOLIDATED_SALES_SQL}) WHERE product_id IS NOT NULL GROUP BY product_id),
summed AS (
  SELECT *, sum(greatest(total_sales, 0)) OVER () AS whole, sum(greatest(total_sales, 0)) OVER (ORDER BY total_sales DESC NULLS LAST) AS upto,
    sum(greatest(total_sales, 0)) OVER (PARTITION BY total_sales) AS own
  FROM totals)
SELECT product_id, total_sales, CASE WHEN total_sales IS NOT NULL AND whole > 0 THEN 100 * CAST(upto AS DOUBLE) / CAST(whole AS DOUBLE) END AS cumulative_share,
  CASE WHEN total_sales IS NULL OR total_sales <= 0 THEN 'C'
       WHEN 100 * (upto - own) < {LIMIT_A} * whole THEN 'A' WHEN 100 * (upto - own) < {LIMIT_B} * whole THEN 'B' ELSE 'C' END AS abc_class
FROM summed
"""
