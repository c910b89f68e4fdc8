"""Structured Streaming versions of the sales jobs over the landing zone.

Every ``start_*`` function starts one or more streaming queries and returns
them; every ``read_*`` function reads what they published. Each query keeps
its progress in its own checkpoint folder, so a stopped query restarted with
the same folders resumes where it stopped: the file source never re-reads a
committed file, the file sink never re-commits a batch, and the state store
versions its aggregates by batch.

Aggregates keep bounded state: per customer id, per product, per month, or
one global row. Customer fan-out is applied when a snapshot is published,
from the per-id state and the static customer table, never row by row.
No aggregate uses a watermark, so a late posting updates its own month no
matter how late it lands.

``trigger`` is passed to ``DataStreamWriter.trigger`` (for example
``{"availableNow": True}`` or ``{"processingTime": "1 minute"}``).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tillroll.layout import SALES_LAYOUT
from tillroll.operators.audits import line_counts
from tillroll.operators.customers import type_customers
from tillroll.operators.enrich import (
    customer_names,
    known_customer_ids,
)
from tillroll.operators.monthly import monthly_alerts, month_of
from tillroll.operators.quartiles import DEFAULT_K, DEFAULT_RANK_ERROR, in_cents, sketch_accuracy, sketched_quartiles
from tillroll.operators.records import has_record_length, load_sales
from tillroll.operators.summaries import customer_summary_from_facts, finish_summary
from tillroll.plans.etl import CUSTOMER_SUMMARY_SCHEMA, PRODUCT_BALANCE_SCHEMA
from tillroll.plans.exports import DETAIL_EXPORT_SCHEMA
from tillroll.streaming.landing import read_delivery_stream, read_landed_lines, read_line_stream
from tillroll.streaming.publish import append_batch, publish_snapshot, read_appended, read_snapshot

AVAILABLE_NOW = {"availableNow": True}

SALES_SCHEMA = StructType(
    [
        StructField("file_id", LongType()),
        StructField("line_no", IntegerType()),
        StructField("sale_id", LongType()),
        StructField("customer_id", LongType()),
        StructField("product_id", LongType()),
        StructField("amount", DecimalType(18, 2)),
        StructField("sale_date", DateType()),
    ]
)
QUARANTINE_SCHEMA = StructType(
    [
        StructField("file_id", LongType()),
        StructField("line_no", IntegerType()),
        StructField("file_name", StringType()),
        StructField("value", StringType()),
        StructField("line_length", IntegerType()),
    ]
)
MONTHLY_TOTALS_SCHEMA = StructType([StructField("month", StringType()), StructField("total_sales", DecimalType(38, 2))])
MONTHLY_ALERTS_SCHEMA = StructType(
    [
        StructField("month", StringType()),
        StructField("total_sales", DecimalType(38, 2)),
        StructField("previous_total", DecimalType(38, 2)),
        StructField("pct_change", DoubleType()),
    ]
)
LOAD_COUNTS_SCHEMA = StructType(
    [
        StructField("lines_read", LongType()),
        StructField("lines_rejected", LongType()),
        StructField("lines_loaded", LongType()),
        StructField("lines_with_null_field", LongType()),
    ]
)
FILE_AUDIT_SCHEMA = StructType(
    [
        StructField("file_id", LongType()),
        StructField("file_name", StringType()),
        StructField("landed_at", TimestampType()),
        StructField("lines_read", LongType()),
        StructField("lines_rejected", LongType()),
        StructField("lines_loaded", LongType()),
        StructField("lines_with_null_field", LongType()),
    ]
)
FENCE_SCHEMA = StructType(
    [
        StructField("n", LongType()),
        StructField("q1", DecimalType(18, 2)),
        StructField("q3", DecimalType(18, 2)),
        StructField("iqr", DecimalType(18, 2)),
        StructField("upper_fence", DecimalType(38, 3)),
    ]
)


def _decoded(lines: DataFrame) -> DataFrame:
    return load_sales(lines.select("file_id", "line_no", "value"))


def _file_sink(df: DataFrame, path: str, checkpoint: str, trigger: dict, partition_by: list[str] | None = None):
    writer = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.outputMode("append").trigger(**trigger).start()


def _snapshots(df: DataFrame, finish, out: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Run a complete-mode aggregate and publish ``finish(state)`` after every batch."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        publish_snapshot(finish(batch), out, batch_id)

    return (
        df.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
        .trigger(**trigger)
        .start()
    )


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for queries started with an ``availableNow`` trigger to finish."""
    for q in queries:
        q.awaitTermination()


# Ingest and quarantine -----------------------------------------------


def start_sales_ingest(
    spark: SparkSession, landing: str, out: str, checkpoint: str, trigger: dict = AVAILABLE_NOW, max_files: int | None = None
) -> list[StreamingQuery]:
    """Append decoded sales to ``out/sales`` and bad-length lines to ``out/quarantine``."""
    lines = read_line_stream(spark, landing, max_files)
    return [
        _file_sink(_decoded(lines), f"{out}/sales", f"{checkpoint}/sales", trigger),
        start_rejected_lines(spark, landing, f"{out}/quarantine", f"{checkpoint}/quarantine", trigger, max_files)[0],
    ]


def read_sales_ingest(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(SALES_SCHEMA).parquet(f"{out}/sales")


def start_rejected_lines(
    spark: SparkSession, landing: str, out: str, checkpoint: str, trigger: dict = AVAILABLE_NOW, max_files: int | None = None
) -> list[StreamingQuery]:
    """Append every bad-length line, with its file name and length, to the quarantine ``out``."""
    lines = read_line_stream(spark, landing, max_files)
    bad = lines.where(~has_record_length(F.col("value"), SALES_LAYOUT.length)).select(
        "file_id", "line_no", "file_name", "value", F.length("value").alias("line_length")
    )
    return [_file_sink(bad, out, checkpoint, trigger)]


def read_rejected_lines(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(out)


# Joined outputs ------------------------------------------------------


def start_orphan_sales(
    spark: SparkSession,
    landing: str,
    customer_rows: DataFrame,
    out: str,
    checkpoint: str,
    trigger: dict = AVAILABLE_NOW,
    max_files: int | None = None,
) -> list[StreamingQuery]:
    """Append each arriving sale whose customer id is NULL or unknown."""
    ids = known_customer_ids(type_customers(customer_rows))
    sales = _decoded(read_line_stream(spark, landing, max_files))
    orphans = sales.join(ids, "customer_id", "left_anti").select(*SALES_SCHEMA.fieldNames())
    return [_file_sink(orphans, out, checkpoint, trigger)]


def read_orphan_sales(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(SALES_SCHEMA).parquet(out)


def start_detail_export(
    spark: SparkSession,
    landing: str,
    customer_rows: DataFrame,
    out: str,
    checkpoint: str,
    trigger: dict = AVAILABLE_NOW,
    max_files: int | None = None,
) -> list[StreamingQuery]:
    """Append enriched sales under one folder per sale date (NULL dates in the default partition)."""
    customers = type_customers(customer_rows).select("customer_id", "name", "birth_date")
    sales = _decoded(read_line_stream(spark, landing, max_files))
    detail = sales.join(customers, "customer_id", "left").select(*DETAIL_EXPORT_SCHEMA.fieldNames())
    return [_file_sink(detail, out, checkpoint, trigger, partition_by=["sale_date"])]


def read_detail_export(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(DETAIL_EXPORT_SCHEMA).parquet(out)


# Aggregates ----------------------------------------------------------


def _sales_state(sales: DataFrame, key) -> DataFrame:
    return sales.groupBy(key).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("amount").alias("amount_total"),
        F.count("amount").alias("amount_count"),
        F.count("sale_id").alias("sale_count"),
    )


def start_customer_summary(
    spark: SparkSession,
    landing: str,
    customer_rows: DataFrame,
    out: str,
    checkpoint: str,
    trigger: dict = AVAILABLE_NOW,
    max_files: int | None = None,
) -> list[StreamingQuery]:
    """Keep per-customer-id totals in state; publish the summary joined to customers after each batch."""
    names = customer_names(type_customers(customer_rows))
    state = _sales_state(_decoded(read_line_stream(spark, landing, max_files)), "customer_id")
    return [_snapshots(state, lambda s: customer_summary_from_facts(s, names), out, checkpoint, trigger)]


def read_customer_summary(spark: SparkSession, out: str) -> DataFrame:
    return read_snapshot(spark, out, CUSTOMER_SUMMARY_SCHEMA)


def start_product_balance(
    spark: SparkSession, landing: str, out: str, checkpoint: str, trigger: dict = AVAILABLE_NOW, max_files: int | None = None
) -> list[StreamingQuery]:
    """Keep per-product totals in state; publish the balance after each batch."""
    state = _sales_state(_decoded(read_line_stream(spark, landing, max_files)), "product_id")
    return [_snapshots(state, lambda s: finish_summary(s, ["product_id"]), out, checkpoint, trigger)]


def read_product_balance(spark: SparkSession, out: str) -> DataFrame:
    return read_snapshot(spark, out, PRODUCT_BALANCE_SCHEMA)


def _monthly_state(spark: SparkSession, landing: str, max_files: int | None) -> DataFrame:
    sales = _decoded(read_line_stream(spark, landing, max_files))
    return sales.groupBy(month_of("sale_date").alias("month")).agg(F.sum("amount").alias("amount_total"))


def _monthly_totals(state: DataFrame) -> DataFrame:
    return state.select("month", F.col("amount_total").cast("decimal(38,2)").alias("total_sales"))


def start_monthly_totals(
    spark: SparkSession, landing: str, out: str, checkpoint: str, trigger: dict = AVAILABLE_NOW, max_files: int | None = None
) -> list[StreamingQuery]:
    """Keep monthly totals in state (months come from sale dates); publish after each batch."""
    return [_snapshots(_monthly_state(spark, landing, max_files), _monthly_totals, out, checkpoint, trigger)]


def read_monthly_totals(spark: SparkSession, out: str) -> DataFrame:
    return read_snapshot(spark, out, MONTHLY_TOTALS_SCHEMA)


def start_monthly_alerts(
    spark: SparkSession,
    landing: str,
    out: str,
    checkpoint: str,
    threshold: float = 50.0,
    trigger: dict = AVAILABLE_NOW,
    max_files: int | None = None,
) -> list[StreamingQuery]:
    """Recompute the swing alerts from the current monthly totals after each batch."""

    def finish(state: DataFrame) -> DataFrame:
        return monthly_alerts(_monthly_totals(state), threshold)

    return [_snapshots(_monthly_state(spark, landing, max_files), finish, out, checkpoint, trigger)]


def read_monthly_alerts(spark: SparkSession, out: str) -> DataFrame:
    return read_snapshot(spark, out, MONTHLY_ALERTS_SCHEMA)


def start_load_audit(
    spark: SparkSession, landing: str, out: str, checkpoint: str, trigger: dict = AVAILABLE_NOW, max_files: int | None = None
) -> list[StreamingQuery]:
    """Running totals of lines read, rejected, loaded and loaded with a NULL field."""
    counts = line_counts(read_line_stream(spark, landing, max_files).select("value"))
    return [_snapshots(counts, lambda s: s, out, checkpoint, trigger)]


def read_load_audit(spark: SparkSession, out: str) -> DataFrame:
    return read_snapshot(spark, out, LOAD_COUNTS_SCHEMA)


def start_approx_fence(
    spark: SparkSession,
    landing: str,
    out: str,
    checkpoint: str,
    k: float = DEFAULT_K,
    rank_error: float = DEFAULT_RANK_ERROR,
    trigger: dict = AVAILABLE_NOW,
    max_files: int | None = None,
) -> list[StreamingQuery]:
    """Keep an exact count and a bounded quantile sketch of amounts; publish the fence after each batch."""
    sales = _decoded(read_line_stream(spark, landing, max_files))
    state = sales.agg(
        F.count("amount").alias("n"),
        F.kll_sketch_agg_bigint(in_cents(F.col("amount")), F.lit(sketch_accuracy(rank_error))).alias("sketch"),
    )

    def finish(s: DataFrame) -> DataFrame:
        q1, q3 = sketched_quartiles(F.col("sketch"), F.col("n"))
        iqr = (q3 - q1).cast("decimal(18,2)")
        return s.select(
            F.col("n").cast("bigint").alias("n"),
            q1.cast("decimal(18,2)").alias("q1"),
            q3.cast("decimal(18,2)").alias("q3"),
            iqr.alias("iqr"),
            (q3 + F.lit(Decimal(str(k))) * iqr).cast("decimal(38,3)").alias("upper_fence"),
        )

    return [_snapshots(state, finish, out, checkpoint, trigger)]


def read_approx_fence(spark: SparkSession, out: str) -> DataFrame:
    return read_snapshot(spark, out, FENCE_SCHEMA)


# Per-delivery audit ----------------------------------------------------


def start_file_audit(
    spark: SparkSession, landing: str, out: str, checkpoint: str, trigger: dict = AVAILABLE_NOW, max_files: int | None = None
) -> list[StreamingQuery]:
    """Append one audit row per arriving delivery, empty deliveries included.

    Each micro-batch of manifest rows looks up its deliveries' lines in the
    landing zone, reading only the landing dates of that batch.
    """
    deliveries = read_delivery_stream(spark, landing, max_files)

    def audit(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            dates = [r.landed_date for r in batch.select("landed_date").distinct().collect()]
            lines = read_landed_lines(spark, landing).where(F.col("landed_date").isin(dates))
            lines = lines.join(batch.select("file_id"), "file_id", "left_semi")
            per_file = line_counts(lines.select("file_id", "value"), keys=["file_id"])
            measures = ["lines_read", "lines_rejected", "lines_loaded", "lines_with_null_field"]
            rows = batch.select("file_id", "file_name", "landed_at").join(per_file, "file_id", "left").select(
                "file_id",
                "file_name",
                "landed_at",
                *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in measures],
            )
            append_batch(rows, out, batch_id)
        finally:
            batch.unpersist()

    return [deliveries.writeStream.option("checkpointLocation", checkpoint).foreachBatch(audit).trigger(**trigger).start()]


def read_file_audit(spark: SparkSession, out: str) -> DataFrame:
    return read_appended(spark, out, FILE_AUDIT_SCHEMA)
