"""Streaming jobs: results after stops and restarts equal the batch results over arrived lines."""

import math

from pyspark.sql import functions as F

from duck_helpers import rows_of, sf_folder
from tillroll.operators.audits import file_load_audit
from tillroll.operators.records import load_sales
from tillroll.operators.summaries import product_balance
from tillroll.streaming import jobs as sj
from tillroll.streaming.landing import land_deliveries
from tillroll.sources.landed import read_sales_files, read_sales_lines


def _land_in_two_waves(spark, landing):
    folder = sf_folder("sf0.001")
    lines, files = read_sales_lines(spark, folder), read_sales_files(spark, folder)
    cut = files.agg(F.percentile_approx(F.col("landed_at").cast("double"), 0.5).alias("c")).first().c
    t = F.col("landed_at").cast("double")
    return lines, files, [files.where(t <= cut), files.where(t > cut)]


def test_stream_jobs_resume_and_match_batch(spark, scratch_dir):
    landing, out, ck = f"{scratch_dir}/landing", f"{scratch_dir}/out", f"{scratch_dir}/ck"
    lines, files, waves = _land_in_two_waves(spark, landing)
    for wave in waves:
        land_deliveries(lines, wave, landing)
        sj.await_all(sj.start_sales_ingest(spark, landing, f"{out}/ingest", f"{ck}/ingest", max_files=50))
        sj.await_all(sj.start_product_balance(spark, landing, f"{out}/products", f"{ck}/products", max_files=50))
        sj.await_all(sj.start_file_audit(spark, landing, f"{out}/files", f"{ck}/files", max_files=50))
        sj.await_all(sj.start_approx_fence(spark, landing, f"{out}/fence", f"{ck}/fence", max_files=50))

    arrived = lines.join(files.select("file_id"), "file_id", "left_semi")
    sales = load_sales(arrived)
    assert rows_of(sj.read_sales_ingest(spark, f"{out}/ingest")) == rows_of(sales)
    assert rows_of(sj.read_product_balance(spark, f"{out}/products")) == rows_of(product_balance(sales))
    assert rows_of(sj.read_file_audit(spark, f"{out}/files")) == rows_of(file_load_audit(lines, files))

    fence = sj.read_approx_fence(spark, f"{out}/fence").collect()[0]
    amounts = sorted(r.amount for r in sales.where("amount is not null").collect())
    n = len(amounts)
    assert fence.n == n
    for p, q in ((0.25, fence.q1), (0.75, fence.q3)):
        first = amounts.index(q) + 1
        last = n - amounts[::-1].index(q)
        target = math.ceil(p * n)
        assert first - 0.001 * n <= target <= last + 0.001 * n


def test_joined_and_monthly_streams_resume_and_match_batch(spark, scratch_dir):
    from tillroll.operators.customers import type_customers
    from tillroll.operators.enrich import orphan_sales
    from tillroll.operators.monthly import monthly_alerts, monthly_totals
    from tillroll.operators.summaries import customer_summary
    from tillroll.sources.landed import read_customer_rows

    landing, out, ck = f"{scratch_dir}/landing", f"{scratch_dir}/out", f"{scratch_dir}/ck"
    lines, files, waves = _land_in_two_waves(spark, landing)
    customer_rows = read_customer_rows(spark, sf_folder("sf0.001"))
    for wave in waves:
        land_deliveries(lines, wave, landing)
        sj.await_all(sj.start_customer_summary(spark, landing, customer_rows, f"{out}/cs", f"{ck}/cs", max_files=50))
        sj.await_all(sj.start_monthly_alerts(spark, landing, f"{out}/ma", f"{ck}/ma", threshold=10.0, max_files=50))
        sj.await_all(sj.start_orphan_sales(spark, landing, customer_rows, f"{out}/os", f"{ck}/os", max_files=50))

    sales = load_sales(lines.join(files.select("file_id"), "file_id", "left_semi"))
    customers = type_customers(customer_rows)
    assert rows_of(sj.read_customer_summary(spark, f"{out}/cs")) == rows_of(customer_summary(sales, customers))
    assert rows_of(sj.read_monthly_alerts(spark, f"{out}/ma")) == rows_of(monthly_alerts(monthly_totals(sales), 10.0))
    assert rows_of(sj.read_orphan_sales(spark, f"{out}/os")) == rows_of(orphan_sales(sales, customers))
