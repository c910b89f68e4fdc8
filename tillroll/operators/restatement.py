"""How much a month's revenue changed after its books were closed.

A delivery of a file counts from its arrival until the next delivery of the
same file arrives. So the books at any moment follow from each delivery's
revenue per month, which is computed once, and the span in which it counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import TOTAL_TYPE
from tillroll.operators.consolidation import first_records
from tillroll.operators.records import DECODED_SALES_SQL, load_sales

CLOSE_DAYS = 5
DAY = 86_400_000_000  # microseconds


def delivery_spans(files: DataFrame) -> DataFrame:
    """Per delivery, when it began to count and when the next delivery of its file replaced it (microseconds, UTC)."""
    next_one = F.lead("since").over(Window.partitionBy("file_name").orderBy("since", "file_id"))
    landed = files.select(F.col("file_id").alias("delivery"), "file_id", "file_name", F.unix_micros("landed_at").alias("since"))
    return landed.select("delivery", "since", next_one.alias("until"))


def month_close_restatement(lines: DataFrame, files: DataFrame, close_days: int = CLOSE_DAYS) -> DataFrame:
    """Per closed month: revenue at its close, revenue now, and the difference.

    A month closes ``close_days`` days after the following month begins (UTC).
    Months that close after the latest delivery are still open and left out.
    Sales count once per delivery, as in the consolidated table; deliveries
    that the manifest does not list and undated sales do not count.
    """
    sales = load_sales(first_records(lines)).where("sale_date IS NOT NULL")
    month = F.trunc("sale_date", "month").alias("month")
    revenue = sales.groupBy("file_id", month).agg(F.sum("amount").alias("total"))

    close = F.unix_date(F.add_months("month", 1)).cast("bigint") * DAY + close_days * DAY
    counted = revenue.join(delivery_spans(files), F.col("delivery") == F.col("file_id")).withColumn("close", close)
    at_close = (F.col("since") < F.col("close")) & (F.col("until").isNull() | (F.col("until") >= F.col("close")))
    now = F.col("until").isNull()

    def total(counts: Column) -> Column:
        return F.coalesce(F.sum(F.when(counts, F.col("total"))), F.lit(0)).cast(TOTAL_TYPE)

    latest = files.agg(F.max(F.unix_micros("landed_at"))).first()[0]
    months = (
        counted.where((at_close | now) & (F.col("close") <= F.lit(latest)))
        .groupBy("month")
        .agg(total(at_close).alias("closed_total"), total(now).alias("current_total"))
    )
    change = (F.col("current_total") - F.col("closed_total")).cast(TOTAL_TYPE)
    return months.select(F.date_format("month", "yyyy-MM").alias("month"), "closed_total", "current_total", change.alias("restatement"))


MONTH_CLOSE_RESTATEMENT_SQL = f"""
WITH sales AS (
  SELECT file_id, strftime(sale_date, '%Y-%m') AS month, CAST(amount AS DECIMAL(18, 2)) AS amount,
    CAST(date_trunc('month', sale_date) + INTERVAL 1 MONTH + INTERVAL 5 DAY AS TIMESTAMP) AS close
  FROM (SELECT DISTINCT ON (file_id, value) * FROM ({DECODED_SALES_SQL}))
  WHERE sale_date IS NOT NULL),
closes AS (SELECT DISTINCT month, close FROM sales WHERE close <= (SELECT max(landed_at)::TIMESTAMP FROM sales_files)),
versions AS (
  SELECT c.month, true AS closed, arg_max(f.file_id, (f.landed_at, f.file_id)) AS file_id
  FROM closes c JOIN sales_files f ON f.landed_at::TIMESTAMP < c.close GROUP BY c.month, f.file_name
  UNION ALL
  SELECT c.month, false, arg_max(f.file_id, (f.landed_at, f.file_id)) FROM closes c, sales_files f GROUP BY c.month, f.file_name),
totals AS (
  SELECT v.month, coalesce(sum(amount) FILTER (closed), 0) AS closed_total, coalesce(sum(amount) FILTER (NOT closed), 0) AS current_total
  FROM versions v JOIN sales s ON s.file_id = v.file_id AND s.month = v.month GROUP BY v.month)
SELECT month, closed_total, current_total, current_total - closed_total AS restatement FROM totals
"""
