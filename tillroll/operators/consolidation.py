"""The sales table that reports can trust: every sale counted once.

Stores send files again, the loader sometimes stores a line twice, and tills
repeat records. Three rules remove such repeats, in this order:

``superseded``  the delivery's file name was delivered again; the latest counts
``reloaded``    a copy of a stored line, equal in file and line number
``repeated``    an earlier line of the same delivery holds the same record

Different records with the same sale id stay, as do returns, zero amounts and
records with fields that could not be decoded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.layout import SALES_LAYOUT, RecordLayout
from tillroll.operators.records import DECODED_SALES_SQL, decode_records, filter_record_length, load_sales
from tillroll.sinks.work import kept_table

# How many copies of one row are made at a time.
COPIES_AT_ONCE = 100_000
# About how many lines one task searches for repeats. It keeps each different one in memory.
LINES_PER_TASK = 500_000


def superseded_files(files: DataFrame) -> DataFrame:
    """Ids of deliveries whose file name has a later delivery (by arrival, then by id)."""
    latest = files.groupBy(F.col("file_name").alias("name")).agg(
        F.max(F.struct("landed_at", "file_id")).alias("latest"), F.count(F.lit(1)).alias("deliveries")
    )
    again = latest.where("deliveries > 1").select("name", F.col("latest.file_id").alias("latest_id"))
    return files.join(again, F.col("file_name") == F.col("name")).where("file_id != latest_id").select("file_id").distinct()


def first_records(lines: DataFrame, layout: RecordLayout = SALES_LAYOUT) -> DataFrame:
    """Each record of each delivery once, at its lowest line number, with the number of ``rows`` that hold it."""
    return (
        filter_record_length(lines, layout.length)
        .groupBy("file_id", "value")
        .agg(F.min("line_no").alias("line_no"), F.count(F.lit(1)).alias("rows"))
    )


def consolidated_sales(lines: DataFrame, files: DataFrame, layout: RecordLayout = SALES_LAYOUT) -> DataFrame:
    """Decoded sales without repeats, columns as in ``load_sales``.

    A delivery that the manifest does not list counts. The number of tasks
    that search for repeats grows with the lines, so none needs more memory
    for more sales. Equal records of a delivery meet in one task, which keeps
    one row for all of them.
    """
    # As a stored table its size is known, so a short one is sent to the lines instead of shuffling them.
    old = kept_table(superseded_files(files), "superseded-deliveries")
    tasks = max(lines.sparkSession.sparkContext.defaultParallelism, -(-lines.count() // LINES_PER_TASK))
    current = filter_record_length(lines, layout.length).join(old, "file_id", "left_anti")
    return load_sales(first_records(current.repartition(tasks, "file_id", "value"), layout), layout)


def copied(rows: DataFrame, times: Column) -> DataFrame:
    """Every row as often as ``times`` says, made in steps of bounded size."""
    whole = F.sequence(F.lit(0), F.floor((times - 1) / COPIES_AT_ONCE))
    stepped = rows.withColumn("times", times).where("times > 0").withColumn("step", F.explode(whole))
    part = F.least(F.lit(COPIES_AT_ONCE), F.col("times") - F.col("step") * COPIES_AT_ONCE).cast("int")
    return stepped.withColumn("copy", F.explode(F.array_repeat(F.lit(0), part))).select(*rows.columns)


def removed_sales(lines: DataFrame, files: DataFrame, layout: RecordLayout = SALES_LAYOUT) -> DataFrame:
    """Every ``load_sales`` row that ``consolidated_sales`` leaves out, with the first ``reason`` that applies."""
    old = superseded_files(files)
    superseded = load_sales(lines.join(old, "file_id", "left_semi"), layout).withColumn("reason", F.lit("superseded"))

    # Only records on several rows need a second look.
    current = lines.join(old, "file_id", "left_anti")
    several = first_records(current, layout).where("rows > 1")
    several = several.select(F.col("file_id").alias("of_file"), F.col("value").alias("of_value"), F.col("line_no").alias("first_line"))
    stored = (
        current.join(several, (F.col("file_id") == F.col("of_file")) & (F.col("value") == F.col("of_value")))
        .groupBy("file_id", "line_no", "value", "first_line")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    again = copied(stored, F.col("rows") - 1).withColumn("reason", F.lit("reloaded"))
    later = stored.where("line_no > first_line").withColumn("reason", F.lit("repeated"))
    rest = again.unionByName(later).select("file_id", "line_no", "value", "reason")
    names = ["file_id", "line_no", *layout.names, "reason"]
    return superseded.unionByName(decode_records(rest, layout).select(*names))


CONSOLIDATED_SALES_SQL = f"""
WITH ranked AS (
  SELECT file_id, row_number() OVER (PARTITION BY file_name ORDER BY landed_at DESC, file_id DESC) AS place FROM sales_files),
kept AS (
  SELECT *, row_number() OVER (PARTITION BY file_id, value ORDER BY line_no) AS copy FROM ({DECODED_SALES_SQL})
  WHERE file_id NOT IN (SELECT file_id FROM ranked WHERE place > 1))
SELECT file_id, line_no, sale_id, customer_id, product_id, CAST(amount AS DECIMAL(18, 2)) AS amount, sale_date FROM kept WHERE copy = 1
"""

REMOVED_SALES_SQL = f"""
WITH ranked AS (
  SELECT file_id, row_number() OVER (PARTITION BY file_name ORDER BY landed_at DESC, file_id DESC) AS place FROM sales_files),
rows AS (
  SELECT *, file_id IN (SELECT file_id FROM ranked WHERE place > 1) AS old,
    row_number() OVER (PARTITION BY file_id, line_no) AS copy,
    min(line_no) OVER (PARTITION BY file_id, value) AS first_line
  FROM ({DECODED_SALES_SQL}))
SELECT file_id, line_no, sale_id, customer_id, product_id, CAST(amount AS DECIMAL(18, 2)) AS amount, sale_date,
  CASE WHEN old THEN 'superseded' WHEN copy > 1 THEN 'reloaded' ELSE 'repeated' END AS reason
FROM rows WHERE old OR copy > 1 OR line_no > first_line
"""
