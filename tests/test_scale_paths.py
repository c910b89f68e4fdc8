"""The paths taken at scale give the same answers: shuffle joins past the broadcast limit, hot keys, sketched fences."""

import glob
import math
from collections import Counter
from decimal import Decimal

from duck_helpers import duck, rows_of, sf_folder
from pyspark.sql import functions as F
from tillroll.operators import consolidation, recommendations
from tillroll.operators.customers import type_customers
from tillroll.operators.enrich import enrich_sales, orphan_sales
from tillroll.operators.quartiles import sketch_accuracy
from tillroll.operators.records import LOAD_SALES_SQL, load_sales
from tillroll.operators.summaries import customer_summary, product_balance
from tillroll.plans import jobs
from tillroll.sinks.files import ROWS_PER_CSV_FILE, publish_report, write_dataset
from tillroll.sources.landed import read_customer_rows, read_sales_lines


def test_shuffle_joins_match_broadcast_joins(spark):
    folder = sf_folder("odd")
    sales = load_sales(read_sales_lines(spark, folder))
    customers = type_customers(read_customer_rows(spark, folder))
    broadcast = rows_of(enrich_sales(sales, customers))
    orphans = rows_of(orphan_sales(sales, customers))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = enrich_sales(sales, customers)
        plan = shuffled._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" not in plan
        assert rows_of(shuffled) == broadcast
        assert rows_of(orphan_sales(sales, customers)) == orphans
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_a_key_holding_a_third_of_the_rows(spark):
    # Made-up sales for the test: one customer and one product carry a third of all rows.
    rows = []
    for i in range(3000):
        hot = i % 3 == 0
        rows.append((i, 99999 if hot else i % 50, 10001 if hot else i % 40, Decimal(i % 997) / 10))
    sales = spark.createDataFrame(rows, "sale_id long, customer_id long, product_id long, amount decimal(18,2)")
    customers = spark.createDataFrame(
        [(99999, "walk-in", None), (99999, "walk-in", None), (1, "A", None)], "customer_id long, name string, birth_date date"
    )
    hot = customer_summary(sales, customers.repartition(2)).where("customer_id = 99999").collect()[0]
    hot_rows = [r for r in rows if r[1] == 99999]
    total = sum(r[3] for r in hot_rows)
    assert hot["total_sales"] == 2 * total and hot["sale_count"] == 2 * len(hot_rows)
    product = product_balance(sales.repartition(7)).where("product_id = 10001").collect()[0]
    assert product["total_sales"] == sum(r[3] for r in rows if r[2] == 10001)


def test_sketched_outliers_respect_the_rank_bounds(spark):
    folder = sf_folder("sf0.001")
    e, k = 0.001, 1.5
    amounts = [r[0] for r in duck(folder).execute(f"SELECT amount FROM ({LOAD_SALES_SQL}) WHERE amount IS NOT NULL ORDER BY 1").fetchall()]
    n = len(amounts)

    def allowed(p):
        target = math.ceil(p * n)
        return [v for i, v in enumerate(amounts, start=1) if abs(i - target) <= e * n] or [amounts[target - 1]]

    low_q1, high_q1 = min(allowed(0.25)), max(allowed(0.25))
    low_q3, high_q3 = min(allowed(0.75)), max(allowed(0.75))
    kk = Decimal(str(k))
    lower = low_q3 + kk * (low_q3 - high_q1)
    upper = high_q3 + kk * (high_q3 - low_q1)
    flagged = [r["amount"] for r in jobs.approx_iqr_outliers(spark, folder).collect()]
    assert all(a > lower for a in flagged)
    assert sum(1 for a in amounts if a > upper) <= len(flagged)
    assert all(a in flagged for a in amounts if a > upper)
    assert sketch_accuracy(e) * e >= 4


def test_large_csv_datasets_have_many_files_and_reports_one(spark, scratch_dir):
    rows = spark.range(2 * ROWS_PER_CSV_FILE + 1).coalesce(1)
    write_dataset(rows, f"{scratch_dir}/dataset", "csv")
    publish_report(rows, f"{scratch_dir}/report", "csv", ["id"])
    assert len(glob.glob(f"{scratch_dir}/dataset/part-*")) == 3
    assert len(glob.glob(f"{scratch_dir}/report/part-*")) == 1
    assert spark.read.option("header", True).csv(f"{scratch_dir}/dataset").distinct().count() == rows.count()


def test_tasks_that_search_for_repeats_grow_with_the_lines(spark, monkeypatch):
    monkeypatch.setattr(consolidation, "LINES_PER_TASK", 50, raising=False)
    # Made-up lines for the test: two deliveries of 2,500 records, each stored twice.
    value = F.concat(F.lpad((F.col("id") % 5000).cast("string"), 5, "0"), F.lit("00001100010004800020230401"))
    lines = spark.range(10_000).select((F.col("id") % 2).alias("file_id"), F.col("id").cast("int").alias("line_no"), value.alias("value"))
    files = spark.createDataFrame([], "file_id long, file_name string, landed_at timestamp")
    sales = consolidation.consolidated_sales(lines, files)
    per_task = Counter(r["task"] for r in sales.withColumn("task", F.spark_partition_id()).collect())
    assert per_task.total() == 5000 and max(per_task.values()) < 100


def test_blocks_of_the_preference_model_grow_with_the_purchases(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "PURCHASES_PER_BLOCK", 50, raising=False)
    purchases = spark.range(1000).selectExpr("int(id % 100) AS customer_id", "int(id % 77) AS product_id", "float(1) AS times")
    model = recommendations.fit_preferences(purchases, factors=2)
    assert model.userFactors.rdd.getNumPartitions() == model.itemFactors.rdd.getNumPartitions() == 20
