"""Named jobs over a folder of landed tables.

Each function takes a session and the folder holding ``sales_text``,
``sales_files`` and ``customer_csv`` and returns a DataFrame. Most are lazy;
jobs that write (reports, exports, quarantines, incremental state) or need
exact statistics first (quartile fences, learned models) run those Spark
jobs before returning. Output folders default to fresh folders under the
session's ``spark.checkpoint.dir``. The functions only wire operators and
parameters together.
"""

from __future__ import annotations

import datetime
import logging
import secrets

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillroll.layout import SALES_LAYOUT
from tillroll.operators import anomaly as anom
from tillroll.operators import assortment as asm
from tillroll.operators import audits as aud
from tillroll.operators import baskets as bsk
from tillroll.operators import consolidation as con
from tillroll.operators import customers as cust
from tillroll.operators import demographics as demo
from tillroll.operators import enrich as enr
from tillroll.operators import forecast as fc
from tillroll.operators import loyalty as loy
from tillroll.operators import monthly as mon
from tillroll.operators import people as ppl
from tillroll.operators import quartiles as qrt
from tillroll.operators import recommendations as rcm
from tillroll.operators import records as rec
from tillroll.operators import recovery as rcv
from tillroll.operators import reports as rep
from tillroll.operators import repurchase as rpc
from tillroll.operators import restatement as rst
from tillroll.operators import sharing as shr
from tillroll.operators import stores as sto
from tillroll.operators import summaries as summ
from tillroll.plans.etl import PRODUCT_BALANCE_SCHEMA, StageError, run_sales_etl
from tillroll.plans.exports import DETAIL_EXPORT_SCHEMA, export_daily_balance, export_sales_detail
from tillroll.plans.incremental import run_until_caught_up
from tillroll.plans.quality import check_sales_quality
from tillroll.sinks.files import publish_report, read_dataset, write_dataset, write_quarantine
from tillroll.sinks.work import new_work_folder
from tillroll.sources.landed import read_customer_rows, read_sales_files, read_sales_lines

log = logging.getLogger(__name__)


def _sales(spark: SparkSession, folder: str) -> DataFrame:
    return rec.load_sales(read_sales_lines(spark, folder))


def _customers(spark: SparkSession, folder: str) -> DataFrame:
    return cust.type_customers(read_customer_rows(spark, folder))


# Ingest ---------------------------------------------------------------


def load_sales(spark: SparkSession, folder: str, counts: Observation | str = "load_sales") -> DataFrame:
    """Decoded sales from every right-length line.

    The scan also counts lines read, rejected and loaded. Pass an
    ``Observation`` to get them once the result was used.
    """
    lines = read_sales_lines(spark, folder)
    fits = rec.has_record_length(F.col("value"), SALES_LAYOUT.length)
    counted = lines.observe(
        counts,
        F.count(F.lit(1)).alias("lines_read"),
        F.count_if(~fits).alias("lines_rejected"),
        F.count_if(fits).alias("lines_loaded"),
    )
    return rec.load_sales(counted)


def filter_record_length(spark: SparkSession, folder: str) -> DataFrame:
    """Sales lines of the record length, unchanged."""
    return rec.filter_record_length(read_sales_lines(spark, folder))


def rejected_lines(spark: SparkSession, folder: str, quarantine_dir: str | None = None) -> DataFrame:
    """Bad-length lines with their file name and length, written to a quarantine table."""
    rows = rec.rejected_lines(read_sales_lines(spark, folder), read_sales_files(spark, folder))
    return write_quarantine(rows, quarantine_dir or new_work_folder(spark, "rejected_lines"))


def bad_field_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Kept lines with at least one undecodable field."""
    return rec.bad_field_lines(read_sales_lines(spark, folder))


def load_customers(spark: SparkSession, folder: str, counts: Observation | str = "load_customers") -> DataFrame:
    """Typed customers, every row kept; counted on the way, with a warning if there are none."""
    rows = read_customer_rows(spark, folder)
    if rows.isEmpty():
        log.warning("no customer rows in %s", folder)
    return cust.type_customers(rows.observe(counts, F.count(F.lit(1)).alias("customers_read")))


def customer_rejects(spark: SparkSession, folder: str, quarantine_dir: str | None = None) -> DataFrame:
    """Customer rows whose id or birth date cannot be typed, written to a quarantine table."""
    rows = cust.customer_rejects(read_customer_rows(spark, folder))
    return write_quarantine(rows, quarantine_dir or new_work_folder(spark, "customer_rejects"))


def customer_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Customer ids on more than one row."""
    return cust.customer_key_audit(_customers(spark, folder))


# Join and summaries ---------------------------------------------------


def enrich_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Every decoded sale with its customer's attributes (left outer join)."""
    return enr.enrich_sales(_sales(spark, folder), _customers(spark, folder))


def orphan_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded sales that match no customer."""
    return enr.orphan_sales(_sales(spark, folder), _customers(spark, folder))


def orphan_count(spark: SparkSession, folder: str) -> DataFrame:
    """Joined sales without a name, and sales without a customer."""
    return enr.orphan_count(_sales(spark, folder), _customers(spark, folder))


def orphan_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Joined sales without a name, split by cause."""
    return enr.orphan_reasons(_sales(spark, folder), _customers(spark, folder))


def customer_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per customer over sales joined to customers."""
    return summ.customer_summary(_sales(spark, folder), _customers(spark, folder))


def product_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per product over decoded sales."""
    return summ.product_balance(_sales(spark, folder))


# Monthly series -------------------------------------------------------


def monthly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per month present."""
    return mon.monthly_totals(_sales(spark, folder))


def monthly_change(spark: SparkSession, folder: str) -> DataFrame:
    """Month-over-month percent change."""
    return mon.monthly_change(mon.monthly_totals(_sales(spark, folder)))


def monthly_alerts(spark: SparkSession, folder: str, threshold: float = 50.0) -> DataFrame:
    """Months whose change exceeds the threshold."""
    return mon.monthly_alerts(mon.monthly_totals(_sales(spark, folder)), threshold)


# Outliers -------------------------------------------------------------


def iqr_fence(spark: SparkSession, folder: str, k: float = qrt.DEFAULT_K) -> DataFrame:
    """Exact quartiles of sale amounts and the upper fence."""
    return qrt.exact_fence(_sales(spark, folder), k).frame(spark)


def iqr_outliers(spark: SparkSession, folder: str, k: float = qrt.DEFAULT_K) -> DataFrame:
    """Sales strictly above the exact upper fence."""
    sales = _sales(spark, folder)
    return qrt.exact_fence(sales, k).outliers(sales)


def outlier_sales_detail(spark: SparkSession, folder: str, k: float = qrt.DEFAULT_K) -> DataFrame:
    """Outlier sales with their customers' attributes; the fence comes from unjoined sales."""
    sales = _sales(spark, folder)
    fence = qrt.exact_fence(sales, k)
    return enr.enrich_sales(fence.outliers(sales), _customers(spark, folder))


def approx_iqr_fence(
    spark: SparkSession, folder: str, k: float = qrt.DEFAULT_K, rank_error: float = qrt.DEFAULT_RANK_ERROR
) -> DataFrame:
    """Quartiles and fence from a rank-bounded quantile sketch."""
    return qrt.approx_fence(_sales(spark, folder), k, rank_error).frame(spark)


def approx_iqr_outliers(
    spark: SparkSession, folder: str, k: float = qrt.DEFAULT_K, rank_error: float = qrt.DEFAULT_RANK_ERROR
) -> DataFrame:
    """Sales above the fence built from sketched quartiles."""
    sales = _sales(spark, folder)
    return qrt.approx_fence(sales, k, rank_error).outliers(sales)


# Audits ---------------------------------------------------------------


def file_load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered file: lines read, rejected, loaded and loaded with bad fields."""
    return aud.file_load_audit(read_sales_lines(spark, folder), read_sales_files(spark, folder))


def redelivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """File names delivered more than once, with whether the content matched."""
    return aud.redelivered_files(read_sales_files(spark, folder), read_sales_lines(spark, folder))


def redelivered_sales_excess(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue counted more than once per re-delivered file name."""
    return aud.redelivered_sales_excess(read_sales_files(spark, folder), read_sales_lines(spark, folder))


def duplicate_sale_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Sale ids used on more than one line of the same delivery."""
    return aud.duplicate_sale_ids(read_sales_lines(spark, folder))


def input_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the inputs are usable, with the first failing check."""
    return aud.input_gate(read_sales_lines(spark, folder), read_customer_rows(spark, folder))


def load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """One-row audit of a load."""
    return rep.load_audit(read_sales_lines(spark, folder), read_customer_rows(spark, folder))


def sales_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue totals through every report, side by side."""
    return rep.sales_reconciliation(read_sales_lines(spark, folder), read_customer_rows(spark, folder))


def sales_quality_checks(
    spark: SparkSession, folder: str, k: float = qrt.DEFAULT_K, threshold: float = 50.0, output_dir: str | None = None
) -> DataFrame:
    """How many rows each statistical check flags; the rows go to ``amount_outliers`` and ``monthly_alerts``."""
    out = output_dir or new_work_folder(spark, "sales_quality_checks")
    report = check_sales_quality(_sales(spark, folder), k, threshold)
    write_dataset(report.outliers, f"{out}/amount_outliers", "parquet")
    write_dataset(report.alerts, f"{out}/monthly_alerts", "parquet")
    return report.summary


# Jobs that write ------------------------------------------------------


def sales_etl(spark: SparkSession, folder: str, output_dir: str | None = None, fmt: str = "csv") -> DataFrame:
    """The batch job; returns the customer summary as written."""
    out = output_dir or new_work_folder(spark, "sales_etl_reports")
    try:
        lines, customer_rows = read_sales_lines(spark, folder), read_customer_rows(spark, folder)
    except AnalysisException as exc:
        raise StageError("extract", exc) from exc
    return run_sales_etl(spark, lines, customer_rows, out, fmt).customer_summary


def sales_detail_export(
    spark: SparkSession, folder: str, output_dir: str | None = None, fmt: str = "parquet"
) -> DataFrame:
    """The date-partitioned detail export, read back."""
    out = output_dir or new_work_folder(spark, "sales_detail_export")
    return export_sales_detail(spark, _sales(spark, folder), _customers(spark, folder), out, fmt)


def incremental_sales_etl(
    spark: SparkSession, folder: str, state_dir: str | None = None, max_deliveries: int | None = None
) -> DataFrame:
    """Process every pending delivery (in runs of ``max_deliveries``); returns the customer summary."""
    state = state_dir or new_work_folder(spark, "incremental_sales_etl")
    result = run_until_caught_up(
        spark,
        read_sales_lines(spark, folder),
        read_sales_files(spark, folder),
        read_customer_rows(spark, folder),
        state,
        max_deliveries=max_deliveries,
    )
    return result.customer_summary


# Sink round trips -----------------------------------------------------


def _round_trip(spark: SparkSession, df: DataFrame, fmt: str, schema, name: str) -> DataFrame:
    path = new_work_folder(spark, name)
    write_dataset(df.select(*schema.fieldNames()), path, fmt)
    return read_dataset(spark, path, fmt, schema)


def sink_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The enriched detail written in parallel as CSV with a header and read back."""
    detail = enr.enrich_sales(_sales(spark, folder), _customers(spark, folder))
    return _round_trip(spark, detail, "csv", DETAIL_EXPORT_SCHEMA, "sink_csv")


def sink_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """The enriched detail written in parallel as Parquet and read back."""
    detail = enr.enrich_sales(_sales(spark, folder), _customers(spark, folder))
    return _round_trip(spark, detail, "parquet", DETAIL_EXPORT_SCHEMA, "sink_parquet")


def sink_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """The enriched detail written as CSV with one folder per sale date, replacing the target, and read back."""
    out = new_work_folder(spark, "sink_partitioned")
    return export_sales_detail(spark, _sales(spark, folder), _customers(spark, folder), out, "csv")


def sink_reports(spark: SparkSession, folder: str, fmt: str = "csv") -> DataFrame:
    """Both reports published as one sorted file each; returns the product report read back."""
    sales, customers = _sales(spark, folder), _customers(spark, folder)
    root = new_work_folder(spark, "sink_reports")
    publish_report(summ.customer_summary(sales, customers), f"{root}/customer_summary", fmt, ["customer_id", "name"])
    publish_report(summ.product_balance(sales), f"{root}/product_balance", fmt, ["product_id"])
    return read_dataset(spark, f"{root}/product_balance", fmt, PRODUCT_BALANCE_SCHEMA)


# Learned checks -------------------------------------------------------


def monthly_sales_forecast(spark: SparkSession, folder: str, horizon: int = 3, z_threshold: float = 3.0) -> DataFrame:
    """The monthly revenue series scored against a learned trend-and-season model, plus forecasts."""
    return fc.monthly_sales_forecast(_sales(spark, folder), horizon, z_threshold)


def sale_anomaly_model(spark: SparkSession, folder: str, threshold: float = anom.DEFAULT_THRESHOLD) -> DataFrame:
    """Every decoded sale scored against learned product, customer and weekday amount profiles."""
    return anom.sale_anomaly_scores(_sales(spark, folder), threshold)


# Store and customer views ---------------------------------------------


def customer_age_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and average ticket by the customer's age band on the sale date."""
    return demo.customer_age_bands(_sales(spark, folder), _customers(spark, folder))


def store_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries, line counts and revenue per store and business date."""
    return sto.store_daily_revenue(read_sales_lines(spark, folder), read_sales_files(spark, folder))


def late_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Sales dated before their delivery's business date, with the lag in days."""
    return sto.late_postings(_sales(spark, folder), read_sales_files(spark, folder))


# Consolidated sales and what builds on them -----------------------------


def _consolidated(spark: SparkSession, folder: str) -> DataFrame:
    return con.consolidated_sales(read_sales_lines(spark, folder), read_sales_files(spark, folder))


def consolidated_sales(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Every sale once, as written to ``sales``; the rows left out go to ``removed`` with their reason."""
    out = output_dir or new_work_folder(spark, "consolidated_sales")
    removed = con.removed_sales(read_sales_lines(spark, folder), read_sales_files(spark, folder))
    write_dataset(removed, f"{out}/removed", "parquet")
    sales = _consolidated(spark, folder)
    write_dataset(sales, f"{out}/sales", "parquet")
    return read_dataset(spark, f"{out}/sales", "parquet", sales.schema)


def month_close_restatement(spark: SparkSession, folder: str, close_days: int = rst.CLOSE_DAYS) -> DataFrame:
    """How much each month's revenue changed after its books were closed."""
    return rst.month_close_restatement(read_sales_lines(spark, folder), read_sales_files(spark, folder), close_days)


def customer_master(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """One clean row per customer id, as written."""
    out = output_dir or new_work_folder(spark, "customer_master")
    master = cust.customer_master(_customers(spark, folder))
    write_dataset(master, out, "parquet")
    return read_dataset(spark, out, "parquet", master.schema)


def customer_rfm(spark: SparkSession, folder: str, as_of: datetime.date | None = None) -> DataFrame:
    """Customers scored by how lately, how often and for how much they bought, up to the last delivery by default."""
    return loy.customer_rfm(_consolidated(spark, folder), as_of or loy.last_arrival(read_sales_files(spark, folder)))


def customer_retention(spark: SparkSession, folder: str, as_of: datetime.date | None = None) -> DataFrame:
    """How many customers of each first month still buy in each later month, and their revenue."""
    return loy.customer_retention(_consolidated(spark, folder), as_of or loy.last_arrival(read_sales_files(spark, folder)))


def product_affinity(spark: SparkSession, folder: str, walk_in: int = bsk.WALK_IN) -> DataFrame:
    """Products bought together on one visit, and how much more often than by chance."""
    return bsk.product_affinity(_consolidated(spark, folder), walk_in)


def product_recommendations(spark: SparkSession, folder: str, top: int = rcm.TOP) -> DataFrame:
    """For each customer, the products not bought yet that suit them best."""
    return rcm.product_recommendations(_consolidated(spark, folder), top)


def daily_product_balance(spark: SparkSession, folder: str, output_dir: str | None = None, fmt: str = "csv") -> DataFrame:
    """The product report per sale date, written with one folder per date and read back."""
    out = output_dir or new_work_folder(spark, "daily_product_balance")
    return export_daily_balance(spark, _sales(spark, folder), out, fmt)


def product_abc(spark: SparkSession, folder: str, limit_a: float = asm.LIMIT_A, limit_b: float = asm.LIMIT_B) -> DataFrame:
    """Products in classes A, B and C by the revenue they bring."""
    return asm.product_abc(_consolidated(spark, folder), limit_a, limit_b)


def customer_repurchase(spark: SparkSession, folder: str, as_of: datetime.date | None = None, horizon: int = rpc.HORIZON) -> DataFrame:
    """How likely each customer is to buy again within ``horizon`` days, seen from the last sale by default."""
    sales = _consolidated(spark, folder)
    return rpc.customer_repurchase(sales, as_of or rpc.latest_sale(sales, loy.last_arrival(read_sales_files(spark, folder))), horizon)


# Recovered, shared and personal data --------------------------------------


def recovered_sales(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Sales found in lines that the length rule rejects, as written."""
    out = output_dir or new_work_folder(spark, "recovered_sales")
    found = rcv.recovered_sales(read_sales_lines(spark, folder))
    write_dataset(found, out, "parquet")
    return read_dataset(spark, out, "parquet", found.schema)


def shareable_sales(
    spark: SparkSession, folder: str, secret: str | None = None, smallest_group: int = shr.SMALLEST_GROUP, output_dir: str | None = None
) -> DataFrame:
    """The export for outside analysts, as written. Without a ``secret``, its tokens match those of no other export."""
    out = output_dir or new_work_folder(spark, "shareable_sales")
    shared = shr.shareable_sales(_sales(spark, folder), _customers(spark, folder), secret or secrets.token_hex(32), smallest_group)
    write_dataset(shared, out, "parquet")
    return read_dataset(spark, out, "parquet", shared.schema)


def customer_identities(spark: SparkSession, folder: str, max_edits: int = ppl.MAX_EDITS) -> DataFrame:
    """Which customer ids belong to one person."""
    return ppl.customer_identities(_customers(spark, folder), max_edits)
