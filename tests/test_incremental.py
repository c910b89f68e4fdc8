"""The incremental job processes each delivery once, across runs and after a stop mid-run."""

from pyspark.sql import functions as F

from duck_helpers import rows_of, sf_folder
from tillroll.operators.customers import type_customers
from tillroll.operators.records import load_sales
from tillroll.operators.summaries import customer_summary
from tillroll.plans.incremental import (
    committed_runs,
    pending_deliveries,
    run_incremental,
    write_run_outputs,
)
from tillroll.sources.landed import read_customer_rows, read_sales_files, read_sales_lines


def test_runs_and_a_stopped_run_add_up_to_the_batch_summary(spark, scratch_dir):
    folder = sf_folder("sf0.001")
    lines, files, customers = (
        read_sales_lines(spark, folder),
        read_sales_files(spark, folder),
        read_customer_rows(spark, folder),
    )
    state = f"{scratch_dir}/state"
    cut = files.agg(F.percentile_approx(F.col("landed_at").cast("double"), 0.5).alias("c")).first().c

    first = run_incremental(spark, lines, files, customers, state, landed_until=F.timestamp_seconds(F.lit(cut)))
    assert first.run == 0 and first.deliveries > 0

    # A run that stops after writing its data but before its commit record.
    runs = committed_runs(spark, state)
    pending = pending_deliveries(spark, files, state, runs, max_deliveries=5)
    write_run_outputs(lines, pending, state, 1)
    assert committed_runs(spark, state) == [0]

    second = run_incremental(spark, lines, files, customers, state, max_deliveries=7)
    assert second.run == 1 and second.deliveries == 7
    third = run_incremental(spark, lines, files, customers, state)
    assert third.run == 2
    last = run_incremental(spark, lines, files, customers, state)
    assert last.deliveries == 0 and last.run is None

    listed = lines.join(files.select("file_id"), "file_id", "left_semi")
    expected = customer_summary(load_sales(listed), type_customers(customers))
    assert rows_of(last.customer_summary) == rows_of(expected)

    sales = spark.read.parquet(f"{state}/sales").where(F.col("run").isin(committed_runs(spark, state)))
    assert sales.count() == load_sales(listed).count()
    ledger = spark.read.parquet(f"{state}/ledger").where(F.col("run").isin(committed_runs(spark, state)))
    assert ledger.count() == files.count() == ledger.select("file_id").distinct().count()


def test_a_delivery_registered_late_with_a_lower_id_is_processed_once(spark, scratch_dir):
    # Three made-up deliveries of one line each; number 9 turns up after 10 and 11.
    lines = spark.createDataFrame(
        [(i, 1, f"0000{i % 9 + 1}00042100010000100020240105") for i in (9, 10, 11)], "file_id bigint, line_no int, value string"
    )
    files = spark.createDataFrame([(i, f"loja0001/vendas_{i}.txt", i) for i in (10, 11, 9)], "file_id bigint, file_name string, at bigint")
    files = files.select("file_id", "file_name", F.timestamp_seconds(F.lit(1_700_000_000) - F.col("at")).alias("landed_at"))
    customers = spark.createDataFrame([("42", "Ana", "1980-01-02")], "customer_id string, name string, birth_date string")
    state = f"{scratch_dir}/state"
    assert run_incremental(spark, lines, files.where("file_id > 9"), customers, state).deliveries == 2
    second = run_incremental(spark, lines, files, customers, state)
    assert second.deliveries == 1
    assert [(r.customer_id, r.sale_count, str(r.total_sales)) for r in second.customer_summary.collect()] == [(42, 3, "30.00")]
    assert run_incremental(spark, lines, files, customers, state).deliveries == 0
