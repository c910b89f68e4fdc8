"""Sales-to-customer matching: the detail join, orphans and per-customer facts.

Two plans are used, chosen by what the result needs:

* Row-level results (the enriched detail, the orphan rows) join every sale
  to the typed customers. Spark broadcasts the customer side where its size
  in bytes allows it; otherwise it runs a sort-merge join, and adaptive
  execution splits a hot customer id across tasks.
* Counted results (summaries, orphan counts) first aggregate sales per
  customer id, which partial aggregation does map-side, so a hot id never
  reaches one task as raw rows. The per-id facts then meet the customers'
  per-id facts. An id on k customer rows multiplies its sales k times,
  exactly as the row-level join does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.customers import LOAD_CUSTOMERS_SQL
from tillroll.operators.records import LOAD_SALES_SQL


def enrich_sales(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Left outer join of decoded sales to typed customers on ``customer_id``.

    Every sale is kept, once per customer row with its id (fan-out), or once
    with NULL name and birth date. A NULL id never matches.
    """
    right = customers.select("customer_id", "name", "birth_date")
    joined = sales.join(right, on="customer_id", how="left")
    return joined.select(*sales.columns, "name", "birth_date")


def known_customer_ids(customers: DataFrame) -> DataFrame:
    """Distinct non-NULL typed customer ids."""
    return customers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()


def orphan_sales(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Decoded sales whose customer id is NULL or matches no typed customer, each once."""
    ids = known_customer_ids(customers)
    return sales.join(ids, on="customer_id", how="left_anti").select(*sales.columns)


def sales_by_customer(sales: DataFrame) -> DataFrame:
    """Per customer id (NULL is one group): rows, exact amount total, amount count, sale count."""
    return sales.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("amount").alias("amount_total"),
        F.count("amount").alias("amount_count"),
        F.count("sale_id").alias("sale_count"),
    )


def customer_names(customers: DataFrame) -> DataFrame:
    """Per typed (customer_id, name): how many customer rows carry it."""
    return (
        customers.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "name")
        .agg(F.count(F.lit(1)).alias("copies"))
    )


def customer_id_facts(customers: DataFrame) -> DataFrame:
    """Per typed customer id: its rows and how many of them have a NULL name."""
    return (
        customers.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_if(F.col("name").isNull()).alias("unnamed_copies"),
        )
    )


def match_facts(per_id: DataFrame, id_facts: DataFrame) -> DataFrame:
    """Per-id sales facts with the customer side's copies (NULL when unmatched)."""
    return per_id.join(id_facts, on="customer_id", how="left")


def orphan_count_from_facts(matched: DataFrame) -> DataFrame:
    """One row: joined rows with a NULL name, and sales with no matching customer."""
    unmatched = F.col("copies").isNull()
    null_name_rows = F.when(unmatched, F.col("rows")).otherwise(F.col("rows") * F.col("unnamed_copies"))
    return matched.agg(
        F.coalesce(F.sum(null_name_rows), F.lit(0)).cast("bigint").alias("null_name_rows"),
        F.coalesce(F.sum(F.when(unmatched, F.col("rows"))), F.lit(0)).cast("bigint").alias("unmatched_sales"),
    )


def orphan_count(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Joined sales without a name (as the job logs it) next to sales matching no customer."""
    return orphan_count_from_facts(match_facts(sales_by_customer(sales), customer_id_facts(customers)))


def orphan_reasons(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Joined sales lacking a name, split by cause; always three rows."""
    m = match_facts(sales_by_customer(sales), customer_id_facts(customers))
    null_id = F.col("customer_id").isNull()
    unknown = F.col("customer_id").isNotNull() & F.col("copies").isNull()
    unnamed = F.col("unnamed_copies") > 0
    totals = m.agg(
        F.sum(F.when(null_id, F.col("rows"))).alias("null_rows"),
        F.sum(F.when(null_id, F.col("amount_total"))).alias("null_amount"),
        F.sum(F.when(unknown, F.col("rows"))).alias("unknown_rows"),
        F.sum(F.when(unknown, F.col("amount_total"))).alias("unknown_amount"),
        F.sum(F.when(unnamed, F.col("rows") * F.col("unnamed_copies"))).alias("unnamed_rows"),
        F.sum(F.when(unnamed, F.col("amount_total") * F.col("unnamed_copies"))).alias("unnamed_amount"),
    )

    def reason(label: str, rows: str, amount: str):
        return F.struct(
            F.lit(label).alias("reason"),
            F.coalesce(F.col(rows), F.lit(0)).cast("bigint").alias("sale_rows"),
            F.col(amount).cast("decimal(38,2)").alias("amount_total"),
        )

    return totals.select(
        F.explode(
            F.array(
                reason("null_customer_id", "null_rows", "null_amount"),
                reason("unknown_customer", "unknown_rows", "unknown_amount"),
                reason("unnamed_customer", "unnamed_rows", "unnamed_amount"),
            )
        ).alias("r")
    ).select("r.*")


ENRICH_SALES_SQL = f"""
SELECT s.file_id, s.line_no, s.sale_id, s.customer_id, s.product_id, s.amount, s.sale_date, c.name, c.birth_date
FROM ({LOAD_SALES_SQL}) s LEFT JOIN ({LOAD_CUSTOMERS_SQL}) c ON s.customer_id = c.customer_id
"""

ORPHAN_SALES_SQL = f"""
SELECT s.* FROM ({LOAD_SALES_SQL}) s
WHERE s.customer_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM ({LOAD_CUSTOMERS_SQL}) c WHERE c.customer_id = s.customer_id)
"""

ORPHAN_COUNT_SQL = f"""
SELECT
  (SELECT count(*) FROM ({ENRICH_SALES_SQL}) e WHERE e.name IS NULL) AS null_name_rows,
  (SELECT count(*) FROM ({ORPHAN_SALES_SQL}) o) AS unmatched_sales
"""

ORPHAN_REASONS_SQL = f"""
WITH e AS ({ENRICH_SALES_SQL}),
c AS (SELECT DISTINCT customer_id FROM ({LOAD_CUSTOMERS_SQL}) WHERE customer_id IS NOT NULL),
tagged AS (
  SELECT CASE WHEN e.customer_id IS NULL THEN 'null_customer_id'
              WHEN e.customer_id NOT IN (SELECT customer_id FROM c) THEN 'unknown_customer'
              ELSE 'unnamed_customer' END AS reason, amount
  FROM e WHERE e.name IS NULL),
reasons AS (SELECT * FROM (VALUES ('null_customer_id'), ('unknown_customer'), ('unnamed_customer')) v(reason))
SELECT r.reason, count(t.reason) AS sale_rows, CAST(sum(t.amount) AS DECIMAL(38, 2)) AS amount_total
FROM reasons r LEFT JOIN tagged t ON r.reason = t.reason
GROUP BY r.reason
"""
