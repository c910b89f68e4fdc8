"""The incremental sales job: process each landed delivery exactly once.

Every run takes the deliveries of the manifest not yet processed, in
``landed_at`` order, and keeps its state as tables in a state folder on
shared storage::

    commits/run=R      one small file per finished run: the commit record
    ledger/run=R       file_id of every delivery the run processed
    sales/run=R        decoded sales of those deliveries (appended)
    quarantine/run=R   their rejected lines, with file name and length
    facts/run=R        per-customer, per-product and per-month partial totals
    reports/...        both reports, republished after every run

Readers only trust runs with a commit record, and a run writes its commit
record last. Whether a delivery is pending is decided by the ledger alone, so
one that is registered late is processed whatever its id. Run numbers are consecutive, so a run stopped at any point is
retried under the same number: its partial folders are overwritten, and
nothing is skipped or counted twice. Reports are re-aggregated from the
bounded per-run partial totals, never from the full sales history, joined to
the current customers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from tillroll.operators.audits import customer_facts, sales_facts
from tillroll.operators.customers import type_customers
from tillroll.operators.records import load_sales, rejected_lines
from tillroll.operators.reports import CUSTOMER_SUMMARY_SQL, customer_summary_of, product_balance_of
from tillroll.plans.etl import CUSTOMER_SUMMARY_SCHEMA, PRODUCT_BALANCE_SCHEMA
from tillroll.sinks.files import publish_report, read_dataset

FACT_KEYS = ["dim", "key", "month", "name"]
FACT_MEASURES = ["rows", "loaded", "null_field", "amount_total", "amount_count", "sale_count"]


@dataclass
class RunResult:
    run: int | None
    deliveries: int
    customer_summary: DataFrame
    product_balance: DataFrame


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        # Nothing written yet; any other failure must not look like an empty history.
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def committed_runs(spark: SparkSession, state_dir: str) -> list[int]:
    """Run numbers with a commit record (one small row each)."""
    commits = _read_or_none(spark, f"{state_dir}/commits")
    if commits is None:
        return []
    return sorted(r.run for r in commits.select("run").distinct().collect())


def committed(spark: SparkSession, state_dir: str, table: str, runs: list[int]) -> DataFrame | None:
    """Rows of a state table from committed runs only (partition-pruned by run)."""
    df = _read_or_none(spark, f"{state_dir}/{table}")
    if df is None or not runs:
        return None
    return df.where(F.col("run").isin(runs))


def unprocessed_deliveries(spark: SparkSession, files: DataFrame, state_dir: str, runs: list[int]) -> DataFrame:
    """Manifest rows in no committed ledger, whatever their id or arrival time."""
    todo = files.select("file_id", "file_name", "landed_at")
    ledger = committed(spark, state_dir, "ledger", runs)
    return todo if ledger is None else todo.join(ledger.select("file_id"), "file_id", "left_anti")


def pending_deliveries(
    spark: SparkSession,
    files: DataFrame,
    state_dir: str,
    runs: list[int],
    landed_until=None,
    max_deliveries: int | None = None,
    unprocessed: DataFrame | None = None,
) -> DataFrame:
    """The deliveries a run takes: unprocessed ones landed by ``landed_until``, earliest first."""
    todo = unprocessed if unprocessed is not None else unprocessed_deliveries(spark, files, state_dir, runs)
    if landed_until is not None:
        todo = todo.where(F.col("landed_at") <= F.lit(landed_until))
    if max_deliveries is not None:
        todo = todo.orderBy("landed_at", "file_id").limit(max_deliveries)
    return todo


def write_run_outputs(lines: DataFrame, pending: DataFrame, state_dir: str, run: int, span=None) -> None:
    """Write a run's sales, quarantine, partial totals and ledger: everything but the commit.

    Each table goes to its own ``run=R`` folder, replaced if a stopped
    attempt of the same run left files there. Delivery ids mostly grow in
    arrival order, so the run's id range is also applied as a plain filter, which
    the Parquet scan uses to skip row groups of older deliveries. ``span``
    (``n, lo, hi`` of the pending deliveries) saves recounting them.
    """
    span = span or pending_span(pending)
    run_lines = (
        lines.select("file_id", "line_no", "value")
        .where(F.col("file_id").between(span.lo, span.hi))
        .join(pending.select("file_id"), "file_id", "left_semi")
    )
    run_lines = run_lines.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        load_sales(run_lines).write.mode("overwrite").parquet(f"{state_dir}/sales/run={run}")
        rejected_lines(run_lines, pending).write.mode("overwrite").parquet(f"{state_dir}/quarantine/run={run}")
        sales_facts(run_lines).write.mode("overwrite").parquet(f"{state_dir}/facts/run={run}")
    finally:
        run_lines.unpersist()
    pending.select("file_id", "landed_at").write.mode("overwrite").parquet(f"{state_dir}/ledger/run={run}")


def pending_span(pending: DataFrame):
    """Count and id range of a run's deliveries, in one aggregate."""
    return pending.agg(
        F.count(F.lit(1)).alias("n"), F.min("file_id").alias("lo"), F.max("file_id").alias("hi")
    ).first()


def commit_run(pending: DataFrame, state_dir: str, run: int) -> None:
    """Write the run's commit record: one file, so it appears whole or not at all."""
    record = pending.agg(F.count(F.lit(1)).alias("deliveries"), F.max("landed_at").alias("last_landed_at"))
    record.coalesce(1).write.mode("overwrite").parquet(f"{state_dir}/commits/run={run}")


def publish_reports(spark: SparkSession, customer_rows: DataFrame, state_dir: str, runs: list[int], fmt: str):
    """Re-aggregate committed partial totals with current customers and publish both reports."""
    parts = committed(spark, state_dir, "facts", runs)
    sales_part = (
        parts.groupBy(*FACT_KEYS).agg(*[F.sum(m).alias(m) for m in FACT_MEASURES])
        if parts is not None
        else None
    )
    facts = customer_facts(type_customers(customer_rows))
    if sales_part is not None:
        facts = sales_part.select(*facts.columns).unionByName(facts)
    customer_path = f"{state_dir}/reports/customer_summary"
    product_path = f"{state_dir}/reports/product_balance"
    publish_report(customer_summary_of(facts), customer_path, fmt, ["customer_id", "name"])
    publish_report(product_balance_of(facts), product_path, fmt, ["product_id"])
    return (
        read_dataset(spark, customer_path, fmt, CUSTOMER_SUMMARY_SCHEMA),
        read_dataset(spark, product_path, fmt, PRODUCT_BALANCE_SCHEMA),
    )


def run_incremental(
    spark: SparkSession,
    lines: DataFrame,
    files: DataFrame,
    customer_rows: DataFrame,
    state_dir: str,
    fmt: str = "parquet",
    landed_until=None,
    max_deliveries: int | None = None,
) -> RunResult:
    """One run: process pending deliveries (those landed by ``landed_until``), then republish."""
    runs = committed_runs(spark, state_dir)
    run = (max(runs) + 1) if runs else 0
    unprocessed = unprocessed_deliveries(spark, files, state_dir, runs).persist(StorageLevel.MEMORY_AND_DISK)
    pending = pending_deliveries(spark, files, state_dir, runs, landed_until, max_deliveries, unprocessed)
    pending = pending.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        span = pending_span(pending)
        count = span.n
        if count:
            write_run_outputs(lines, pending, state_dir, run, span)
            commit_run(pending, state_dir, run)
            runs = runs + [run]
    finally:
        pending.unpersist()
        unprocessed.unpersist()
    customers, products = publish_reports(spark, customer_rows, state_dir, runs, fmt)
    return RunResult(run if count else None, count, customers, products)


def run_until_caught_up(
    spark: SparkSession,
    lines: DataFrame,
    files: DataFrame,
    customer_rows: DataFrame,
    state_dir: str,
    fmt: str = "parquet",
    max_deliveries: int | None = None,
) -> RunResult:
    """Repeat runs until no delivery is pending; returns the last run's result."""
    while True:
        result = run_incremental(spark, lines, files, customer_rows, state_dir, fmt, max_deliveries=max_deliveries)
        if result.deliveries == 0 or max_deliveries is None:
            return result


# Only deliveries listed in the manifest are ever processed; once all are,
# the customer report equals the customer summary over their lines.
INCREMENTAL_SALES_ETL_SQL = CUSTOMER_SUMMARY_SQL.replace(
    "FROM sales_text",
    "FROM (SELECT * FROM sales_text WHERE file_id IN (SELECT file_id FROM sales_files)) AS sales_text",
)
