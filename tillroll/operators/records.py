"""Fixed-width sales lines: length filter, quarantine and positional decode.

All operators here are narrow transformations (no shuffle) except where a
line is matched to its file's manifest entry. They accept any extra columns
on the line table (``file_id``, ``line_no``, a file name, ...) and carry them
through unchanged, so the same code serves landed tables and raw text files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.layout import SALES_LAYOUT, RecordLayout


def has_record_length(value: Column, length: int) -> Column:
    """True when ``value`` has exactly ``length`` characters (code points, nothing trimmed).

    NULL lines are false, so every line is either kept or rejected.
    """
    return F.coalesce(F.length(value) == F.lit(length), F.lit(False))


def filter_record_length(lines: DataFrame, length: int = SALES_LAYOUT.length, value: str = "value") -> DataFrame:
    """Keep lines of exactly ``length`` characters, all columns unchanged."""
    return lines.where(has_record_length(F.col(value), length))


def rejected_lines(
    lines: DataFrame,
    files: DataFrame | None = None,
    length: int = SALES_LAYOUT.length,
) -> DataFrame:
    """The quarantine: lines that fail the record-length rule, with their length.

    With a delivery manifest (``file_id``, ``file_name``), each rejected
    line gets its file's name, NULL when the file is not listed. Only the
    rejected lines (a small share) take part in the join.
    """
    bad = lines.where(~has_record_length(F.col("value"), length)).select(
        "file_id", "line_no", "value", F.length("value").alias("line_length")
    )
    if files is None:
        return bad.select("file_id", "line_no", "value", "line_length")
    names = files.select("file_id", "file_name")
    return bad.join(names, "file_id", "left").select("file_id", "line_no", "file_name", "value", "line_length")


def decode_records(
    lines: DataFrame,
    layout: RecordLayout = SALES_LAYOUT,
    value: str = "value",
    keep_value: bool = False,
) -> DataFrame:
    """Keep right-length lines and decode each positional field into a typed column.

    A field that cannot be parsed is NULL; the row is kept. The raw line is
    dropped unless ``keep_value``.
    """
    record = F.col(value)
    carried = [c for c in lines.columns if c != value]
    extra = [record] if keep_value else []
    return filter_record_length(lines, layout.length, value).select(*carried, *extra, *layout.columns(record))


def load_sales(lines: DataFrame, layout: RecordLayout = SALES_LAYOUT) -> DataFrame:
    """Decoded sales: ``file_id, line_no`` plus the layout's typed fields."""
    return decode_records(lines.select("file_id", "line_no", "value"), layout)


def null_field_names(layout: RecordLayout = SALES_LAYOUT) -> Column:
    """Array of the names of decoded fields that are NULL, in layout order."""
    flags = [F.when(F.col(name).isNull(), F.lit(name)) for name in layout.names]
    return F.array_compact(F.array(*flags))


def any_field_null(layout: RecordLayout = SALES_LAYOUT) -> Column:
    """True when any decoded field of the layout is NULL."""
    cond = F.lit(False)
    for name in layout.names:
        cond = cond | F.col(name).isNull()
    return cond


def bad_field_lines(lines: DataFrame, layout: RecordLayout = SALES_LAYOUT) -> DataFrame:
    """Right-length lines that are kept but have at least one undecodable field.

    ``bad_fields`` names the NULL fields in layout order.
    """
    decoded = decode_records(lines.select("file_id", "line_no", "value"), layout, keep_value=True)
    return decoded.where(any_field_null(layout)).select(
        "file_id", "line_no", "value", null_field_names(layout).alias("bad_fields")
    )


# DuckDB form of the decode, used by tests as the expected answer. Integer
# fields accept blanks around an optional sign and ASCII digits; the date
# needs eight ASCII digits forming a real date.
DECODED_SALES_SQL = """
SELECT file_id, line_no,
  CASE WHEN regexp_full_match(trim(substr(value, 1, 5), ' '), '[+-]?[0-9]+')
       THEN TRY_CAST(trim(substr(value, 1, 5), ' ') AS BIGINT) END AS sale_id,
  CASE WHEN regexp_full_match(trim(substr(value, 6, 5), ' '), '[+-]?[0-9]+')
       THEN TRY_CAST(trim(substr(value, 6, 5), ' ') AS BIGINT) END AS customer_id,
  CASE WHEN regexp_full_match(trim(substr(value, 11, 5), ' '), '[+-]?[0-9]+')
       THEN TRY_CAST(trim(substr(value, 11, 5), ' ') AS BIGINT) END AS product_id,
  CASE WHEN regexp_full_match(trim(substr(value, 16, 8), ' '), '[+-]?[0-9]+')
       THEN CAST(TRY_CAST(trim(substr(value, 16, 8), ' ') AS BIGINT) AS DECIMAL(18, 2)) / 100 END AS amount,
  CASE WHEN regexp_full_match(substr(value, 24, 8), '[0-9]{8}')
       THEN TRY_CAST(try_strptime(substr(value, 24, 8), '%Y%m%d') AS DATE) END AS sale_date,
  value
FROM sales_text
WHERE length(value) = 31
"""

LOAD_SALES_SQL = f"""
SELECT file_id, line_no, sale_id, customer_id, product_id, CAST(amount AS DECIMAL(18, 2)) AS amount, sale_date
FROM ({DECODED_SALES_SQL})
"""

FILTER_RECORD_LENGTH_SQL = "SELECT file_id, line_no, value FROM sales_text WHERE length(value) = 31"

REJECTED_LINES_SQL = """
SELECT t.file_id, t.line_no, f.file_name, t.value, CAST(length(t.value) AS INTEGER) AS line_length
FROM sales_text t LEFT JOIN sales_files f ON t.file_id = f.file_id
WHERE length(t.value) <> 31
"""

BAD_FIELD_LINES_SQL = f"""
SELECT file_id, line_no, value,
  list_filter([
    CASE WHEN sale_id IS NULL THEN 'sale_id' END,
    CASE WHEN customer_id IS NULL THEN 'customer_id' END,
    CASE WHEN product_id IS NULL THEN 'product_id' END,
    CASE WHEN amount IS NULL THEN 'amount' END,
    CASE WHEN sale_date IS NULL THEN 'sale_date' END], lambda x: x IS NOT NULL) AS bad_fields
FROM ({DECODED_SALES_SQL})
WHERE sale_id IS NULL OR customer_id IS NULL OR product_id IS NULL OR amount IS NULL OR sale_date IS NULL
"""
