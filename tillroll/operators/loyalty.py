"""Who buys, how lately, how often and for how much, and who comes back.

Both reports read consolidated sales. Dates later than ``as_of`` are mistyped
and do not count, nor do sales without a date or a customer.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import TOTAL_TYPE, exact_total
from tillroll.operators.consolidation import CONSOLIDATED_SALES_SQL
from tillroll.operators.ranks import values_at_ranks
from tillroll.sinks.work import kept_table

SCORES = 5


def last_arrival(files: DataFrame) -> datetime.date | None:
    """The UTC date of the latest delivery; None without deliveries."""
    days = F.floor(F.unix_micros(F.max("landed_at")) / 86_400_000_000).cast("int")
    return files.agg(F.date_from_unix_date(days)).first()[0]


def dated_purchases(sales: DataFrame, as_of: datetime.date | None) -> DataFrame:
    return sales.where(F.col("customer_id").isNotNull() & (F.col("sale_date") <= F.lit(as_of).cast("date")))


def score(customers: DataFrame, column: str) -> Column:
    """From 1 to ``SCORES``: which part of the customers has a value up to the customer's own, ties included.

    With n customers, k of them up to the customer's value, the score is
    ``SCORES * k / n`` rounded up. It is above s exactly if the value reaches
    that at rank ``s * n / SCORES`` rounded down, plus 1, so a few values
    decide on all scores.
    """
    _, steps = values_at_ranks(customers, column, lambda n: [s * n // SCORES + 1 for s in range(1, SCORES)])
    value = F.col(column)
    # A missing value ranks below all others, so everyone reaches it.
    reached = [F.lit(1) if step is None else F.when(value >= F.lit(step), 1).otherwise(0) for step in steps]
    return sum(reached, F.lit(1)).cast("int")


def customer_rfm(sales: DataFrame, as_of: datetime.date | None) -> DataFrame:
    """Per customer: last sale, number of sales, revenue, and a score from 1 to 5 for each of them."""
    customers = dated_purchases(sales, as_of).groupBy("customer_id").agg(
        F.max("sale_date").alias("last_sale_date"), F.count("sale_id").alias("sale_count"), exact_total(F.col("amount")).alias("total_sales")
    )
    customers = kept_table(customers, "customer-purchases")
    scores = {"recency": "last_sale_date", "frequency": "sale_count", "monetary": "total_sales"}
    return customers.select("*", *[score(customers, column).alias(f"{name}_score") for name, column in scores.items()])


def months_between(later: Column, earlier: Column) -> Column:
    return ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("int")


def customer_retention(sales: DataFrame, as_of: datetime.date | None) -> DataFrame:
    """Per month of first purchase and month since: how many of these customers still bought, and their revenue.

    Every month up to ``as_of`` has a row, also when nobody bought.
    """
    month = F.trunc("sale_date", "month").alias("month")
    active = dated_purchases(sales, as_of).groupBy("customer_id", month).agg(F.sum("amount").alias("total"))
    first = F.min("month").over(Window.partitionBy("customer_id")).alias("cohort")
    cells = kept_table(
        active.select("month", "total", first)
        .groupBy("cohort", months_between(F.col("month"), F.col("cohort")).alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_customers"), F.sum("total").alias("total_sales")),
        "retention-cells",
    )
    until = months_between(F.lit(as_of).cast("date"), F.col("cohort"))
    grid = cells.where("months_since = 0").select(
        "cohort", F.col("active_customers").alias("cohort_size"), F.explode(F.sequence(F.lit(0), until)).alias("months_since")
    )
    found = F.coalesce("active_customers", F.lit(0))
    return grid.join(cells, ["cohort", "months_since"], "left").select(
        F.date_format("cohort", "yyyy-MM").alias("cohort_month"),
        "months_since",
        "cohort_size",
        found.alias("active_customers"),
        (found / F.col("cohort_size")).cast("double").alias("retention"),
        F.coalesce("total_sales", F.lit(0)).cast(TOTAL_TYPE).alias("total_sales"),
    )


DATED_PURCHASES_SQL = f"""
SELECT * FROM ({CONSOLIDATED_SALES_SQL})
WHERE customer_id IS NOT NULL AND sale_date <= (SELECT CAST(max(landed_at)::TIMESTAMP AS DATE) FROM sales_files)
"""

CUSTOMER_RFM_SQL = f"""
WITH c AS (
  SELECT customer_id, max(sale_date) AS last_sale_date, count(sale_id) AS sale_count, CAST(sum(amount) AS DECIMAL(38, 2)) AS total_sales
  FROM ({DATED_PURCHASES_SQL}) GROUP BY customer_id)
SELECT *,
  CAST((5 * count(*) OVER (ORDER BY last_sale_date) + count(*) OVER () - 1) // count(*) OVER () AS INTEGER) AS recency_score,
  CAST((5 * count(*) OVER (ORDER BY sale_count) + count(*) OVER () - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
  CAST((5 * count(*) OVER (ORDER BY total_sales NULLS FIRST) + count(*) OVER () - 1) // count(*) OVER () AS INTEGER) AS monetary_score
FROM c
"""

CUSTOMER_RETENTION_SQL = f"""
WITH p AS (SELECT *, date_trunc('month', min(sale_date) OVER (PARTITION BY customer_id)) AS cohort FROM ({DATED_PURCHASES_SQL})),
last AS (SELECT CAST(max(landed_at)::TIMESTAMP AS DATE) AS as_of FROM sales_files),
grid AS (
  SELECT cohort, count(DISTINCT customer_id) AS cohort_size,
    unnest(range(0, 1 + date_diff('month', cohort, (SELECT as_of FROM last)))) AS months_since
  FROM p GROUP BY cohort),
cells AS (
  SELECT cohort, date_diff('month', cohort, sale_date) AS months_since, count(DISTINCT customer_id) AS active, sum(amount) AS total
  FROM p GROUP BY ALL)
SELECT strftime(g.cohort, '%Y-%m') AS cohort_month, CAST(g.months_since AS INTEGER) AS months_since, cohort_size,
  coalesce(active, 0) AS active_customers, coalesce(active, 0) / cohort_size AS retention, coalesce(total, 0) AS total_sales
FROM grid g LEFT JOIN cells c ON c.cohort = g.cohort AND c.months_since = g.months_since
"""
