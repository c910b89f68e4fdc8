"""Monthly revenue series, month-over-month change and swing alerts.

The totals are one keyed aggregate with map-side combining. The series has
one row per month present (at most twelve per calendar year), so the
change is computed with an unpartitioned window over that tiny table,
never over sales rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import TOTAL_TYPE
from tillroll.operators.records import LOAD_SALES_SQL

MONTH_FORMAT = "yyyy-MM"


def month_of(date_col: str = "sale_date"):
    """The ``yyyy-MM`` label of a date; NULL for undated rows."""
    return F.date_format(F.col(date_col), MONTH_FORMAT)


def monthly_facts(sales: DataFrame, date_col: str = "sale_date", amount_col: str = "amount") -> DataFrame:
    """Per month present: the exact amount total (mergeable partial)."""
    return sales.groupBy(month_of(date_col).alias("month")).agg(F.sum(amount_col).alias("amount_total"))


def monthly_totals(sales: DataFrame, date_col: str = "sale_date", amount_col: str = "amount") -> DataFrame:
    """Total revenue per calendar month present; undated rows form the NULL month."""
    return monthly_facts(sales, date_col, amount_col).select(
        "month", F.col("amount_total").cast(TOTAL_TYPE).alias("total_sales")
    )


def with_previous(totals: DataFrame) -> DataFrame:
    """Add the previous month present's total and the percent change.

    Order is month ascending with the NULL month first, so undated sales
    are the baseline of the first real month. The change is computed in
    double precision from the exact totals and is NULL for the first row,
    after a NULL or zero total, and for a NULL total.
    """
    w = Window.orderBy(F.col("month").asc_nulls_first())
    prev = F.lag("total_sales").over(w)
    cur_d = F.col("total_sales").cast("double")
    prev_d = F.col("previous_total").cast("double")
    pct = F.when(
        F.col("previous_total").isNotNull() & (F.col("previous_total") != 0) & F.col("total_sales").isNotNull(),
        (cur_d - prev_d) / prev_d * F.lit(100.0),
    )
    return totals.select("month", "total_sales", prev.alias("previous_total")).withColumn("pct_change", pct)


def monthly_change(totals: DataFrame) -> DataFrame:
    """Month-over-month percent change across the months present."""
    return with_previous(totals).select("month", "total_sales", "pct_change")


def monthly_alerts(totals: DataFrame, threshold: float = 50.0) -> DataFrame:
    """Months whose change exceeds ``threshold`` percent either way (strictly)."""
    return (
        with_previous(totals)
        .where(F.col("pct_change").isNotNull() & (F.abs(F.col("pct_change")) > F.lit(float(threshold))))
        .select("month", "total_sales", "previous_total", "pct_change")
    )


MONTHLY_TOTALS_SQL = f"""
SELECT strftime(sale_date, '%Y-%m') AS month, CAST(sum(amount) AS DECIMAL(38, 2)) AS total_sales
FROM ({LOAD_SALES_SQL}) GROUP BY 1
"""

MONTHLY_WITH_PREVIOUS_SQL = f"""
SELECT month, total_sales, previous_total,
  CASE WHEN previous_total IS NOT NULL AND previous_total <> 0 AND total_sales IS NOT NULL
       THEN (CAST(total_sales AS DOUBLE) - CAST(previous_total AS DOUBLE)) / CAST(previous_total AS DOUBLE) * 100.0
  END AS pct_change
FROM (
  SELECT month, total_sales, lag(total_sales) OVER (ORDER BY month ASC NULLS FIRST) AS previous_total
  FROM ({MONTHLY_TOTALS_SQL}))
"""

MONTHLY_CHANGE_SQL = f"SELECT month, total_sales, pct_change FROM ({MONTHLY_WITH_PREVIOUS_SQL})"

MONTHLY_ALERTS_SQL = f"""
SELECT month, total_sales, previous_total, pct_change FROM ({MONTHLY_WITH_PREVIOUS_SQL})
WHERE pct_change IS NOT NULL AND abs(pct_change) > 50
"""
