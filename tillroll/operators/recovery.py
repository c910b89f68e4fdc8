"""Sales hidden in lines that the length rule rejects.

Some lines hold several records glued together, or a record followed by
blanks. Such a line is cut into records again; it counts only if nothing else
is left over, and a record only if all its fields can be decoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.layout import SALES_LAYOUT, RecordLayout
from tillroll.operators.records import DECODED_SALES_SQL, any_field_null, decode_records, filter_record_length, has_record_length
from tillroll.sinks.work import kept_table


def hidden_records(lines: DataFrame, length: int) -> DataFrame:
    """The pieces of ``length`` characters of each rejected line, numbered by ``record_no`` from 1."""
    value = F.col("value")
    pieces = F.floor(F.length(value) / length).cast("int")
    rest = F.substr(value, pieces * length + 1)
    whole = lines.where(~has_record_length(value, length) & (F.length(value) > length) & (F.rtrim(rest) == ""))
    return whole.select("file_id", "line_no", "value", F.explode(F.sequence(F.lit(1), pieces)).alias("record_no")).withColumn(
        "value", F.substr(value, (F.col("record_no") - 1) * length + 1, F.lit(length))
    )


def recovered_sales(lines: DataFrame, layout: RecordLayout = SALES_LAYOUT) -> DataFrame:
    """One row per recovered sale: ``file_id``, ``line_no``, ``record_no`` and the decoded fields.

    A record that the same delivery also holds on a line of its own is not
    recovered, and of equal records in one delivery only the first is. So
    neither copies of rows nor repeated records add revenue.
    """
    decoded = decode_records(hidden_records(lines, layout.length), layout, keep_value=True).where(~any_field_null(layout))
    first = F.min(F.struct("line_no", "record_no", *layout.names)).alias("first")
    # Stored, so that Spark knows how few they are when it looks for them among all lines.
    found = kept_table(decoded.groupBy("file_id", "value").agg(first), "hidden-records")
    loaded = filter_record_length(lines, layout.length).select("file_id", "value")
    loaded = loaded.join(found.select("file_id", "value"), ["file_id", "value"], "left_semi").distinct()
    return found.join(loaded, ["file_id", "value"], "left_anti").select("file_id", "first.*")


RECOVERED_SALES_SQL = f"""
WITH pieces AS (
  SELECT file_id, {{'line_no': line_no, 'record_no': piece}} AS line_no, substr(value, 31 * (piece - 1) + 1, 31) AS value
  FROM (
    SELECT DISTINCT file_id, line_no, value, CAST(unnest(range(1, length(value) // 31 + 1)) AS INTEGER) AS piece
    FROM sales_text WHERE length(value) <> 31 AND trim(substr(value, 31 * (length(value) // 31) + 1), ' ') = '')),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY file_id, value ORDER BY line_no) AS place
  FROM ({DECODED_SALES_SQL.replace("FROM sales_text", "FROM pieces")})
  WHERE sale_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL AND amount IS NOT NULL AND sale_date IS NOT NULL)
SELECT file_id, line_no.line_no, line_no.record_no, sale_id, customer_id, product_id, CAST(amount AS DECIMAL(18, 2)) AS amount, sale_date
FROM ranked WHERE place = 1 AND (file_id, value) NOT IN (SELECT (file_id, value) FROM sales_text)
"""
