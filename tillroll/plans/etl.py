"""The end-to-end batch sales job: load, gate, join, summarize, publish.

Plan, in five Spark actions:

0. The input gate counts lines and customers; a failed gate raises before
   anything is written.
1. One job scans the sales lines and the customer rows once and writes the
   bounded job facts (per customer id, per product, per month, line counts,
   customer copies) to a work folder under the shared checkpoint folder.
   This cuts the lineage, so later steps never rescan the inputs and an
   executor lost afterwards costs nothing.
2. One small query over the facts gives the load audit.
3. The customer summary and the product balance are each published as one
   sorted file, replacing the previous report.

Errors name the stage they happened in: validate, extract, transform or load.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType

from tillroll.operators.audits import GateFailed, enforce_gate, gate_verdict, input_gate, job_facts, one_row
from tillroll.operators.customers import type_customers
from tillroll.operators.reports import (
    CUSTOMER_SUMMARY_SQL,
    customer_summary_of,
    load_audit_from_facts,
    product_balance_of,
)
from tillroll.sinks.files import check_format, publish_report, read_dataset
from tillroll.sinks.work import kept_table, new_work_folder

log = logging.getLogger(__name__)

CUSTOMER_SUMMARY_SCHEMA = StructType(
    [
        StructField("customer_id", LongType()),
        StructField("name", StringType()),
        StructField("total_sales", DecimalType(38, 2)),
        StructField("sale_count", LongType()),
        StructField("avg_ticket", DecimalType(18, 2)),
    ]
)
PRODUCT_BALANCE_SCHEMA = StructType(
    [
        StructField("product_id", LongType()),
        StructField("total_sales", DecimalType(38, 2)),
        StructField("sale_count", LongType()),
        StructField("avg_ticket", DecimalType(18, 2)),
    ]
)

CUSTOMER_REPORT = "customer_summary"
PRODUCT_REPORT = "product_balance"


class StageError(RuntimeError):
    """A job failure, labelled with the stage it happened in."""

    def __init__(self, stage: str, cause: BaseException):
        super().__init__(f"{stage} stage failed: {cause}")
        self.stage = stage
        self.cause = cause


@dataclass
class EtlResult:
    customer_summary: DataFrame
    product_balance: DataFrame
    audit: dict


def run_sales_etl(
    spark: SparkSession,
    lines: DataFrame,
    customer_rows: DataFrame,
    output_dir: str,
    fmt: str = "csv",
    work_dir: str | None = None,
) -> EtlResult:
    """Run the batch job over landed sales lines and customer rows.

    ``lines`` has ``value`` (plus any origin columns); ``customer_rows`` has
    the three customer text fields. Reports go to
    ``output_dir/customer_summary`` and ``output_dir/product_balance``.
    """
    try:
        check_format(fmt)
    except ValueError as exc:
        raise StageError("validate", exc) from exc

    try:
        enforce_gate(input_gate(lines, customer_rows))
    except GateFailed as exc:
        raise StageError("validate", exc) from exc
    except Exception as exc:
        raise StageError("extract", exc) from exc

    work = work_dir or new_work_folder(spark, "sales_etl")
    try:
        facts_path = f"{work}/facts"
        job_facts(lines, type_customers(customer_rows)).write.mode("overwrite").parquet(facts_path)
        facts = spark.read.parquet(facts_path)
    except Exception as exc:
        raise StageError("extract", exc) from exc

    try:
        audit = load_audit_from_facts(facts)
        gate = gate_verdict(
            audit.select(
                F.col("customers_read").alias("customer_rows"),
                F.col("lines_read").alias("sales_lines"),
                F.col("lines_loaded").alias("valid_lines"),
            )
        )
        row = one_row(audit, gate.select("passed", "reason")).first().asDict()
    except Exception as exc:
        raise StageError("extract", exc) from exc
    if not row["customers_read"]:
        log.warning("no customer rows were loaded")
    if not row["lines_loaded"]:
        log.warning("no sales line has the record length")
    if not row["passed"]:
        gate_counts = {"customer_rows": row["customers_read"], "sales_lines": row["lines_read"], "valid_lines": row["lines_loaded"]}
        raise StageError("validate", GateFailed(row["reason"], gate_counts))
    if row["lines_rejected"]:
        log.warning("%d sales lines had the wrong length and were left out", row["lines_rejected"])
    if row["orphan_rows"]:
        log.warning("%d joined sales have no customer name", row["orphan_rows"])

    try:
        # Stored before they are published, so a failure belongs to its own stage.
        customers_report = kept_table(customer_summary_of(facts), "customer-report")
        products_report = kept_table(product_balance_of(facts), "product-report")
    except Exception as exc:
        raise StageError("transform", exc) from exc

    customer_path = f"{output_dir.rstrip('/')}/{CUSTOMER_REPORT}"
    product_path = f"{output_dir.rstrip('/')}/{PRODUCT_REPORT}"
    try:
        publish_report(customers_report, customer_path, fmt, ["customer_id", "name"])
        publish_report(products_report, product_path, fmt, ["product_id"])
    except Exception as exc:
        raise StageError("load", exc) from exc

    audit_row = {k: row[k] for k in audit.columns}
    log.info("load audit: %s", audit_row)
    return EtlResult(
        customer_summary=read_dataset(spark, customer_path, fmt, CUSTOMER_SUMMARY_SCHEMA),
        product_balance=read_dataset(spark, product_path, fmt, PRODUCT_BALANCE_SCHEMA),
        audit=audit_row,
    )


# The published customer report holds exactly the customer summary.
SALES_ETL_SQL = CUSTOMER_SUMMARY_SQL
