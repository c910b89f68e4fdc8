"""Audit and reconciliation reports built from the one-pass job facts.

Each report reads the bounded facts table of
:func:`tillroll.operators.audits.job_facts`, never the sales lines again,
so a report costs one scan of the inputs however many numbers it shows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import TOTAL_TYPE
from tillroll.operators.audits import facts_for, job_facts, line_counts_from_facts, one_row
from tillroll.operators.customers import type_customers
from tillroll.operators.enrich import match_facts, orphan_count_from_facts
from tillroll.operators.enrich import ENRICH_SALES_SQL
from tillroll.operators.monthly import MONTHLY_TOTALS_SQL
from tillroll.operators.records import LOAD_SALES_SQL
from tillroll.operators.summaries import (
    CUSTOMER_SUMMARY_SQL,
    PRODUCT_BALANCE_SQL,
    customer_summary_from_facts,
    finish_summary,
)

SALES_MEASURES = ["rows", "amount_total", "amount_count", "sale_count"]


def per_customer_id(facts: DataFrame) -> DataFrame:
    return facts_for(facts, "customer", "customer_id").select("customer_id", *SALES_MEASURES)


def customer_names_from_facts(facts: DataFrame) -> DataFrame:
    return (
        facts_for(facts, "customer_row", "customer_id")
        .where(F.col("customer_id").isNotNull())
        .select("customer_id", "name", F.col("rows").alias("copies"))
    )


def customer_id_facts_from_facts(facts: DataFrame) -> DataFrame:
    return (
        customer_names_from_facts(facts)
        .groupBy("customer_id")
        .agg(
            F.sum("copies").alias("copies"),
            F.coalesce(F.sum(F.when(F.col("name").isNull(), F.col("copies"))), F.lit(0)).alias("unnamed_copies"),
        )
    )


def customer_summary_of(facts: DataFrame) -> DataFrame:
    return customer_summary_from_facts(per_customer_id(facts), customer_names_from_facts(facts))


def product_balance_of(facts: DataFrame) -> DataFrame:
    return finish_summary(facts_for(facts, "product", "product_id"), ["product_id"])


def monthly_totals_of(facts: DataFrame) -> DataFrame:
    return facts_for(facts, "month").select("month", F.col("amount_total").cast(TOTAL_TYPE).alias("total_sales"))


def orphan_count_of(facts: DataFrame) -> DataFrame:
    return orphan_count_from_facts(match_facts(per_customer_id(facts), customer_id_facts_from_facts(facts)))


def customers_read_of(facts: DataFrame) -> DataFrame:
    return facts_for(facts, "customer_row").agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("customers_read")
    )


def load_audit_from_facts(facts: DataFrame) -> DataFrame:
    """One row: lines read/rejected/loaded, customers read, orphan rows, report sizes."""
    return one_row(
        line_counts_from_facts(facts).select("lines_read", "lines_rejected", "lines_loaded"),
        customers_read_of(facts),
        orphan_count_of(facts).select(F.col("null_name_rows").alias("orphan_rows")),
        customer_summary_of(facts).agg(F.count(F.lit(1)).alias("customer_summary_rows")),
        product_balance_of(facts).agg(F.count(F.lit(1)).alias("product_balance_rows")),
    )


def materialized_facts(lines: DataFrame, customer_rows: DataFrame) -> DataFrame:
    """The job facts from one scan of each input, checkpointed to the shared folder.

    The facts table is bounded (ids, products, months), and every report
    reads it several times; checkpointing it once keeps the inputs from being
    scanned again for each part of a report.
    """
    return job_facts(lines, type_customers(customer_rows)).checkpoint()


def load_audit(lines: DataFrame, customer_rows: DataFrame) -> DataFrame:
    """One-row audit of a load, from one scan of each input."""
    return load_audit_from_facts(materialized_facts(lines, customer_rows))


def reconciliation_from_facts(facts: DataFrame) -> DataFrame:
    """Revenue through decoded sales, product balance, months and customers, side by side."""

    def total(df: DataFrame, column: str, alias: str) -> DataFrame:
        return df.agg(F.coalesce(F.sum(column), F.lit(0)).cast(TOTAL_TYPE).alias(alias))

    sums = one_row(
        total(facts_for(facts, "lines"), "amount_total", "decoded_total"),
        total(product_balance_of(facts), "total_sales", "product_total"),
        total(monthly_totals_of(facts), "total_sales", "monthly_total"),
        total(customer_summary_of(facts), "total_sales", "customer_total"),
    )
    agree = (F.col("decoded_total") == F.col("product_total")) & (F.col("decoded_total") == F.col("monthly_total"))
    return sums.select(
        "decoded_total",
        "product_total",
        "monthly_total",
        "customer_total",
        agree.alias("totals_agree"),
        (F.col("customer_total") - F.col("decoded_total")).cast(TOTAL_TYPE).alias("fanout_excess"),
    )


def sales_reconciliation(lines: DataFrame, customer_rows: DataFrame) -> DataFrame:
    """Check that revenue adds up the same way through every report, from one scan of each input."""
    return reconciliation_from_facts(materialized_facts(lines, customer_rows))


LOAD_AUDIT_SQL = f"""
SELECT
  (SELECT count(*) FROM sales_text) AS lines_read,
  (SELECT count(*) FROM sales_text WHERE length(value) <> 31) AS lines_rejected,
  (SELECT count(*) FROM sales_text WHERE length(value) = 31) AS lines_loaded,
  (SELECT count(*) FROM customer_csv) AS customers_read,
  (SELECT count(*) FROM ({ENRICH_SALES_SQL}) WHERE name IS NULL) AS orphan_rows,
  (SELECT count(*) FROM ({CUSTOMER_SUMMARY_SQL})) AS customer_summary_rows,
  (SELECT count(*) FROM ({PRODUCT_BALANCE_SQL})) AS product_balance_rows
"""

SALES_RECONCILIATION_SQL = f"""
WITH t AS (SELECT
  CAST(coalesce((SELECT sum(amount) FROM ({LOAD_SALES_SQL})), 0) AS DECIMAL(38, 2)) AS decoded_total,
  CAST(coalesce((SELECT sum(total_sales) FROM ({PRODUCT_BALANCE_SQL})), 0) AS DECIMAL(38, 2)) AS product_total,
  CAST(coalesce((SELECT sum(total_sales) FROM ({MONTHLY_TOTALS_SQL})), 0) AS DECIMAL(38, 2)) AS monthly_total,
  CAST(coalesce((SELECT sum(total_sales) FROM ({CUSTOMER_SUMMARY_SQL})), 0) AS DECIMAL(38, 2)) AS customer_total)
SELECT decoded_total, product_total, monthly_total, customer_total,
  decoded_total = product_total AND decoded_total = monthly_total AS totals_agree,
  CAST(customer_total - decoded_total AS DECIMAL(38, 2)) AS fanout_excess
FROM t
"""
