"""Store-level views: daily revenue per store and sales posted late.

A delivery's file name carries its store and business date. Lines are first
aggregated per delivery (map-side combined, so one huge delivery never
reaches a task as raw rows), and only those per-delivery facts meet the
manifest; the late-posting detail joins decoded sales to the manifest's
parsed names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import TOTAL_TYPE
from tillroll.functions.parsing import strict_date
from tillroll.layout import SALES_LAYOUT, RecordLayout
from tillroll.operators.records import DECODED_SALES_SQL, LOAD_SALES_SQL, has_record_length

# Delivery file names: the store folder, then vendas_ and the business date
# as yyyyMMdd, e.g. loja0002/vendas_20210103.txt.
FILE_NAME_PATTERN = r"^([^/]+)/vendas_([0-9]{8})\.txt$"


def parse_deliveries(files: DataFrame) -> DataFrame:
    """Manifest rows with ``store`` and ``business_date`` taken from the file name (NULL if it does not fit)."""
    fits = F.col("file_name").rlike(FILE_NAME_PATTERN)
    return files.select(
        "file_id",
        "file_name",
        "landed_at",
        F.when(fits, F.regexp_extract("file_name", FILE_NAME_PATTERN, 1)).alias("store"),
        F.when(fits, strict_date(F.regexp_extract("file_name", FILE_NAME_PATTERN, 2), "yyyyMMdd")).alias(
            "business_date"
        ),
    )


def store_daily_revenue(lines: DataFrame, files: DataFrame, layout: RecordLayout = SALES_LAYOUT) -> DataFrame:
    """Per store and business date: deliveries, lines read, rejected and loaded, and revenue.

    Every manifest row counts, re-deliveries included (they are separate
    deliveries); lines of files missing from the manifest are not counted.
    """
    record = F.col("value")
    ok = has_record_length(record, layout.length)
    amount = F.when(ok, layout.parsed(record)["amount"])
    per_file = lines.select("file_id", ok.alias("ok"), amount.alias("amount")).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines_read"),
        F.count_if("ok").alias("lines_loaded"),
        F.sum("amount").alias("revenue"),
    )
    joined = parse_deliveries(files).join(per_file, "file_id", "left")
    return joined.groupBy("store", "business_date").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.coalesce(F.sum("lines_read"), F.lit(0)).cast("bigint").alias("lines_read"),
        F.coalesce(F.sum(F.col("lines_read") - F.col("lines_loaded")), F.lit(0)).cast("bigint").alias("lines_rejected"),
        F.coalesce(F.sum("lines_loaded"), F.lit(0)).cast("bigint").alias("lines_loaded"),
        F.sum("revenue").cast(TOTAL_TYPE).alias("revenue"),
    )


def late_postings(sales: DataFrame, files: DataFrame) -> DataFrame:
    """Decoded sales dated before their delivery's business date, with store and lag in days."""
    deliveries = parse_deliveries(files).select("file_id", "store", "business_date")
    return (
        sales.join(deliveries, "file_id")
        .where(F.col("sale_date") < F.col("business_date"))
        .select(*sales.columns, "store", "business_date", F.datediff("business_date", "sale_date").alias("lag_days"))
    )


_DELIVERIES_SQL = """
SELECT file_id, file_name, landed_at,
  CASE WHEN regexp_full_match(file_name, '[^/]+/vendas_[0-9]{8}\\.txt')
       THEN regexp_extract(file_name, '^([^/]+)/', 1) END AS store,
  CASE WHEN regexp_full_match(file_name, '[^/]+/vendas_[0-9]{8}\\.txt')
       THEN TRY_CAST(try_strptime(regexp_extract(file_name, 'vendas_([0-9]{8})\\.txt$', 1), '%Y%m%d') AS DATE) END
    AS business_date
FROM sales_files
"""

STORE_DAILY_REVENUE_SQL = f"""
WITH d AS ({DECODED_SALES_SQL}),
per_file AS (
  SELECT t.file_id, count(*) AS lines_read, count(*) FILTER (WHERE length(t.value) = 31) AS lines_loaded
  FROM sales_text t GROUP BY t.file_id),
money AS (SELECT file_id, sum(amount) AS revenue FROM d GROUP BY file_id),
f AS ({_DELIVERIES_SQL})
SELECT f.store, f.business_date, count(*) AS deliveries,
  coalesce(sum(p.lines_read), 0)::BIGINT AS lines_read,
  coalesce(sum(p.lines_read - p.lines_loaded), 0)::BIGINT AS lines_rejected,
  coalesce(sum(p.lines_loaded), 0)::BIGINT AS lines_loaded,
  CAST(sum(m.revenue) AS DECIMAL(38, 2)) AS revenue
FROM f LEFT JOIN per_file p ON f.file_id = p.file_id LEFT JOIN money m ON f.file_id = m.file_id
GROUP BY f.store, f.business_date
"""

LATE_POSTINGS_SQL = f"""
SELECT s.*, f.store, f.business_date, CAST(f.business_date - s.sale_date AS INTEGER) AS lag_days
FROM ({LOAD_SALES_SQL}) s JOIN ({_DELIVERIES_SQL}) f ON s.file_id = f.file_id
WHERE s.sale_date < f.business_date
"""
