"""Load audits, delivery checks, the input gate, and the one-pass job facts.

The central piece is :func:`sales_facts`: one pass over the sales lines that
decodes each line once and aggregates it under several keys at the same
time (all lines, per customer id, per product, per month). Every count the
audits need, and the inputs of both summaries, come out of that bounded
table, so a job reads the large line table once instead of once per
question. Keyed results are combined map-side before the shuffle.

One-row results are assembled without joins: each part is a global
aggregate of exactly one row, the parts are unioned with their other
columns NULL, and one final aggregate takes each column's only value.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import joined_total, split_units
from tillroll.functions.parsing import strict_integer
from tillroll.layout import SALES_LAYOUT, RecordLayout
from tillroll.operators.records import DECODED_SALES_SQL, decode_records, has_record_length
from tillroll.sinks.work import kept_table


def one_row(*parts: DataFrame) -> DataFrame:
    """Put the columns of several one-row aggregates side by side in one row."""
    names = [c for p in parts for c in p.columns]
    types = {f.name: f.dataType for p in parts for f in p.schema.fields}
    padded = [
        p.select(*[F.col(c) if c in p.columns else F.lit(None).cast(types[c]).alias(c) for c in names])
        for p in parts
    ]
    return reduce(DataFrame.unionByName, padded).agg(*[F.max(c).alias(c) for c in names])


def sales_facts(lines: DataFrame, layout: RecordLayout = SALES_LAYOUT) -> DataFrame:
    """Bounded facts about a line table, from one scan.

    Columns: ``dim`` (one of ``lines``, ``customer``, ``product``,
    ``month``), ``key`` (the customer or product id), ``month``, and the
    measures ``rows``, ``loaded``, ``null_field``, ``amount_total``,
    ``amount_count``, ``sale_count``. The ``lines`` row covers every line,
    rejected ones included; the keyed rows cover decoded sales only.
    """
    record = F.col("value")
    ok = has_record_length(record, layout.length)
    # The amount is kept as integer cents: it is checked, counted and summed
    # (as two bigints) without building a decimal for every line.
    amount_field = next(f for f in layout.fields if f.name == "amount")
    fields = {f.name: F.when(ok, f.parse(record)) for f in layout.fields if f.name != "amount"}
    fields["amount"] = F.when(ok, strict_integer(amount_field.raw(record)))
    any_null = F.lit(False)
    for name in layout.names:
        any_null = any_null | F.col(name).isNull()
    decoded = lines.select(ok.alias("ok"), *[c.alias(n) for n, c in fields.items()]).withColumn(
        "null_field", F.col("ok") & any_null
    )
    hi, lo = split_units(F.col("amount"))
    month = F.date_format("sale_date", "yyyy-MM")
    no_key = F.lit(None).cast("bigint")
    no_month = F.lit(None).cast("string")

    def entry(dim: str, key, mon):
        return F.struct(F.lit(dim).alias("dim"), key.alias("key"), mon.alias("month"))

    dims = F.array(
        entry("lines", no_key, no_month),
        F.when(F.col("ok"), entry("customer", F.col("customer_id"), no_month)),
        F.when(F.col("ok"), entry("product", F.col("product_id"), no_month)),
        F.when(F.col("ok"), entry("month", no_key, month)),
    )
    return (
        decoded.select("*", F.explode(dims).alias("d"))
        .where(F.col("d").isNotNull())
        .groupBy("d.dim", "d.key", "d.month")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if("ok").alias("loaded"),
            F.count_if("null_field").alias("null_field"),
            F.sum(hi).alias("amount_hi"),
            F.sum(lo).alias("amount_lo"),
            F.count("amount").alias("amount_count"),
            F.count("sale_id").alias("sale_count"),
        )
        .select(
            "dim",
            "key",
            "month",
            "rows",
            "loaded",
            "null_field",
            joined_total(F.col("amount_hi"), F.col("amount_lo")).alias("amount_total"),
            "amount_count",
            "sale_count",
            F.lit(None).cast("string").alias("name"),
        )
    )


def customer_facts(customers: DataFrame) -> DataFrame:
    """Typed customer rows counted per ``(customer_id, name)``, shaped like :func:`sales_facts`."""
    return (
        customers.groupBy(F.col("customer_id").alias("key"), "name")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            F.lit("customer_row").alias("dim"),
            "key",
            F.lit(None).cast("string").alias("month"),
            "rows",
            F.lit(0).cast("bigint").alias("loaded"),
            F.lit(0).cast("bigint").alias("null_field"),
            F.lit(None).cast("decimal(38,2)").alias("amount_total"),
            F.lit(0).cast("bigint").alias("amount_count"),
            F.lit(0).cast("bigint").alias("sale_count"),
            "name",
        )
    )


def job_facts(lines: DataFrame, customers: DataFrame, layout: RecordLayout = SALES_LAYOUT) -> DataFrame:
    """Sales facts and customer facts in one bounded table: everything the batch job needs."""
    return sales_facts(lines, layout).unionByName(customer_facts(customers))


def facts_for(facts: DataFrame, dim: str, key: str | None = None) -> DataFrame:
    """The rows of one dimension, with ``key`` renamed (e.g. to ``customer_id``)."""
    part = facts.where(F.col("dim") == dim).drop("dim")
    if key is not None:
        part = part.withColumnRenamed("key", key)
    return part


def line_counts_from_facts(facts: DataFrame) -> DataFrame:
    """One row: lines read, rejected, loaded and loaded with a NULL field."""
    lines = facts_for(facts, "lines")
    return lines.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("lines_read"),
        F.coalesce(F.sum(F.col("rows") - F.col("loaded")), F.lit(0)).cast("bigint").alias("lines_rejected"),
        F.coalesce(F.sum("loaded"), F.lit(0)).cast("bigint").alias("lines_loaded"),
        F.coalesce(F.sum("null_field"), F.lit(0)).cast("bigint").alias("lines_with_null_field"),
    )


def line_counts(lines: DataFrame, layout: RecordLayout = SALES_LAYOUT, keys: list[str] | None = None) -> DataFrame:
    """Lines read, rejected, loaded and loaded with a NULL field, per ``keys`` (or overall)."""
    record = F.col("value")
    ok = has_record_length(record, layout.length)
    any_null = F.lit(False)
    for value in layout.parsed(record).values():
        any_null = any_null | value.isNull()
    flagged = lines.select(*(keys or []), ok.alias("ok"), (ok & any_null).alias("bad"))
    grouped = flagged.groupBy(*keys) if keys else flagged
    return grouped.agg(
        F.count(F.lit(1)).alias("lines_read"),
        F.count_if(~F.col("ok")).alias("lines_rejected"),
        F.count_if("ok").alias("lines_loaded"),
        F.count_if("bad").alias("lines_with_null_field"),
    )


def file_load_audit(lines: DataFrame, files: DataFrame, layout: RecordLayout = SALES_LAYOUT) -> DataFrame:
    """Per delivered file: lines read, rejected, loaded, and loaded with a NULL field.

    Every manifest row appears, with zeros for empty files. Lines of files
    missing from the manifest are not reported.
    """
    per_file = line_counts(lines, layout, ["file_id"])
    measures = ["lines_read", "lines_rejected", "lines_loaded", "lines_with_null_field"]
    return files.select("file_id", "file_name", "landed_at").join(per_file, "file_id", "left").select(
        "file_id",
        "file_name",
        "landed_at",
        *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in measures],
    )


def redelivered_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """File names delivered more than once, and whether every delivery had the same lines.

    Two deliveries have the same content when their sets of distinct
    ``(line_no, value)`` pairs are equal. For each name with ``d``
    deliveries this holds exactly when every pair occurring in any of them
    occurs in all ``d``; the check counts deliveries per pair with keyed
    aggregates, never comparing deliveries pairwise. Re-delivered ids are
    broadcast after a size check, so the other lines are dropped before any
    shuffle.
    """
    names = (
        files.groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .where(F.col("deliveries") >= 2)
    )
    redelivered = files.select("file_id", "file_name").join(names.select("file_name"), "file_name", "left_semi")
    holders = (
        lines.select("file_id", "line_no", "value")
        .join(redelivered, "file_id")
        .groupBy("file_name", "line_no", "value")
        .agg(F.count_distinct("file_id").alias("holders"))
    )
    per_name = holders.join(names.select("file_name", "deliveries"), "file_name").groupBy("file_name").agg(
        F.bool_and(F.col("holders") == F.col("deliveries")).alias("all_shared")
    )
    return names.join(per_name, "file_name", "left").select(
        "file_name",
        F.col("deliveries").cast("bigint").alias("deliveries"),
        "first_landed_at",
        "last_landed_at",
        F.coalesce(F.col("all_shared"), F.lit(True)).alias("same_content"),
    )


def redelivered_sales_excess(files: DataFrame, lines: DataFrame, layout: RecordLayout = SALES_LAYOUT) -> DataFrame:
    """Revenue counted more than once because a file name was delivered again.

    Per file name delivered two or more times: ``total_revenue`` over all its
    deliveries, ``latest_revenue`` of the latest delivery alone (by
    ``landed_at``, then ``file_id``), and ``excess_revenue``, their
    difference: what keeping only the latest delivery would remove. Only
    lines of re-delivered names are decoded (their ids are broadcast after a
    size check), and the latest delivery is picked with an aggregate, never
    a per-name sort.
    """
    repeated = files.groupBy("file_name").agg(F.count(F.lit(1)).alias("deliveries")).where(F.col("deliveries") >= 2)
    candidates = files.select("file_id", "file_name", "landed_at").join(repeated.select("file_name"), "file_name", "left_semi")
    wanted_lines = lines.join(candidates.select("file_id"), "file_id", "left_semi")
    per_file = revenue_per_file(wanted_lines, layout)
    deliveries = candidates.join(per_file, "file_id", "left")
    latest_key = F.struct("landed_at", "file_id")
    per_name = deliveries.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.sum("revenue").alias("total"),
        F.max_by(F.col("revenue"), latest_key).alias("latest"),
    )
    return per_name.where(F.col("deliveries") >= 2).select(
        "file_name",
        F.col("deliveries").cast("bigint").alias("deliveries"),
        F.col("total").cast("decimal(38,2)").alias("total_revenue"),
        F.col("latest").cast("decimal(38,2)").alias("latest_revenue"),
        (F.coalesce(F.col("total"), F.lit(0)) - F.coalesce(F.col("latest"), F.lit(0))).cast("decimal(38,2)").alias(
            "excess_revenue"
        ),
    )


def revenue_per_file(lines: DataFrame, layout: RecordLayout = SALES_LAYOUT) -> DataFrame:
    """Per delivery: the exact sum of decoded amounts (NULL when none)."""
    decoded = decode_records(lines.select("file_id", "value"), layout)
    return decoded.groupBy("file_id").agg(F.sum("amount").alias("revenue"))


def duplicate_sale_ids(lines: DataFrame, layout: RecordLayout = SALES_LAYOUT) -> DataFrame:
    """Sale ids used on two or more decoded lines of the same delivery.

    ``distinct_lines`` = 1 means an exact repeat; more means conflicting
    records under one id. Ids are counted first, so only lines of repeated ids
    are compared.
    """
    decoded = decode_records(lines.select("file_id", "line_no", "value"), layout, keep_value=True)
    decoded = decoded.select("file_id", "sale_id", "line_no", "value").where(F.col("sale_id").isNotNull())
    counts = decoded.groupBy("file_id", "sale_id").agg(F.count(F.lit(1)).alias("line_count")).where("line_count >= 2")
    repeated = kept_table(counts, "repeated-ids")
    compared = (
        decoded.join(repeated, ["file_id", "sale_id"], "left_semi")
        .groupBy("file_id", "sale_id")
        .agg(F.count_distinct("value").alias("distinct_lines"), F.count_distinct("line_no").alias("distinct_line_numbers"))
    )
    return repeated.join(compared, ["file_id", "sale_id"])


def gate_verdict(counts: DataFrame) -> DataFrame:
    """Add ``passed`` and the first failing ``reason`` to customer/sales/valid counts."""
    reason = (
        F.when(F.col("customer_rows") <= 0, F.lit("no_customers"))
        .when(F.col("sales_lines") <= 0, F.lit("no_sales"))
        .when(F.col("valid_lines") <= 0, F.lit("no_valid_sales"))
    )
    return counts.select(
        "customer_rows", "sales_lines", "valid_lines", reason.isNull().alias("passed"), reason.alias("reason")
    )


def input_gate(lines: DataFrame, customer_rows: DataFrame, length: int = SALES_LAYOUT.length) -> DataFrame:
    """One row saying whether the inputs are usable, and if not, why."""
    counts = one_row(
        customer_rows.agg(F.count(F.lit(1)).alias("customer_rows")),
        lines.agg(
            F.count(F.lit(1)).alias("sales_lines"),
            F.count_if(has_record_length(F.col("value"), length)).alias("valid_lines"),
        ),
    )
    return gate_verdict(counts)


class GateFailed(RuntimeError):
    """Raised when the inputs fail the gate; nothing has been written."""

    def __init__(self, reason: str, counts: dict):
        super().__init__(f"input gate failed: {reason} ({counts})")
        self.reason = reason
        self.counts = counts


def enforce_gate(gate: DataFrame) -> dict:
    """Evaluate a gate row; raise :class:`GateFailed` unless it passed."""
    row = gate.first().asDict()
    if not row["passed"]:
        raise GateFailed(row["reason"], row)
    return row


FILE_LOAD_AUDIT_SQL = f"""
WITH d AS ({DECODED_SALES_SQL}),
per_file AS (
  SELECT t.file_id, count(*) AS lines_read,
    count(*) FILTER (WHERE length(t.value) <> 31) AS lines_rejected,
    count(*) FILTER (WHERE length(t.value) = 31) AS lines_loaded
  FROM sales_text t GROUP BY t.file_id),
nulls AS (
  SELECT file_id, count(*) AS lines_with_null_field FROM d
  WHERE sale_id IS NULL OR customer_id IS NULL OR product_id IS NULL OR amount IS NULL OR sale_date IS NULL
  GROUP BY file_id)
SELECT f.file_id, f.file_name, f.landed_at,
  coalesce(p.lines_read, 0) AS lines_read, coalesce(p.lines_rejected, 0) AS lines_rejected,
  coalesce(p.lines_loaded, 0) AS lines_loaded, coalesce(n.lines_with_null_field, 0) AS lines_with_null_field
FROM sales_files f LEFT JOIN per_file p ON f.file_id = p.file_id LEFT JOIN nulls n ON f.file_id = n.file_id
"""

REDELIVERED_FILES_SQL = """
WITH names AS (
  SELECT file_name, count(*) AS deliveries, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
  FROM sales_files GROUP BY file_name HAVING count(*) >= 2),
sets AS (
  SELECT f.file_name, f.file_id,
    coalesce((SELECT list(DISTINCT (t.line_no, t.value) ORDER BY (t.line_no, t.value))
              FROM sales_text t WHERE t.file_id = f.file_id), []) AS content
  FROM sales_files f WHERE f.file_name IN (SELECT file_name FROM names))
SELECT n.file_name, n.deliveries, n.first_landed_at, n.last_landed_at,
  (SELECT count(DISTINCT content) FROM sets s WHERE s.file_name = n.file_name) = 1 AS same_content
FROM names n
"""

REDELIVERED_SALES_EXCESS_SQL = f"""
WITH rev AS (SELECT file_id, sum(amount) AS revenue FROM ({DECODED_SALES_SQL}) GROUP BY file_id),
d AS (
  SELECT f.file_name, f.landed_at, f.file_id, r.revenue,
    row_number() OVER (PARTITION BY f.file_name ORDER BY f.landed_at DESC, f.file_id DESC) AS recency
  FROM sales_files f LEFT JOIN rev r ON f.file_id = r.file_id)
SELECT file_name, count(*) AS deliveries,
  CAST(sum(revenue) AS DECIMAL(38, 2)) AS total_revenue,
  CAST(max(CASE WHEN recency = 1 THEN revenue END) AS DECIMAL(38, 2)) AS latest_revenue,
  CAST(coalesce(sum(revenue), 0) - coalesce(max(CASE WHEN recency = 1 THEN revenue END), 0) AS DECIMAL(38, 2))
    AS excess_revenue
FROM d GROUP BY file_name HAVING count(*) >= 2
"""

DUPLICATE_SALE_IDS_SQL = f"""
SELECT file_id, sale_id, count(*) AS line_count, count(DISTINCT value) AS distinct_lines,
  count(DISTINCT line_no) AS distinct_line_numbers
FROM ({DECODED_SALES_SQL}) WHERE sale_id IS NOT NULL
GROUP BY file_id, sale_id HAVING count(*) >= 2
"""

INPUT_GATE_SQL = """
WITH c AS (
  SELECT (SELECT count(*) FROM customer_csv) AS customer_rows,
         (SELECT count(*) FROM sales_text) AS sales_lines,
         (SELECT count(*) FROM sales_text WHERE length(value) = 31) AS valid_lines)
SELECT customer_rows, sales_lines, valid_lines,
  customer_rows > 0 AND sales_lines > 0 AND valid_lines > 0 AS passed,
  CASE WHEN customer_rows <= 0 THEN 'no_customers' WHEN sales_lines <= 0 THEN 'no_sales'
       WHEN valid_lines <= 0 THEN 'no_valid_sales' END AS reason
FROM c
"""
