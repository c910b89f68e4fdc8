"""The whole batch job from raw files: a customer CSV and a fixed-width sales file."""

import os
from decimal import Decimal

from pyspark.sql import functions as F

from tillroll.operators.customers import type_customers
from tillroll.operators.monthly import monthly_alerts, monthly_change, monthly_totals
from tillroll.operators.quartiles import exact_fence
from tillroll.operators.records import load_sales
from tillroll.plans.etl import run_sales_etl
from tillroll.plans.exports import export_sales_detail
from tillroll.sources.files import read_customer_csv, read_sales_text

CUSTOMERS = "customer_id,name,birth_date\n1,João Silva,1980-05-12\n2,Maria Souza,1995-07-30\n"
SALES = [
    "0000100001100010004800020230401",
    "0000200001100010004800020230402",
    "0000300001100010004900020230403",
    "0000400001100020005000020230404",
    "0000500001100020005000020230405",
    "0000600002100020003000020230406",
    "0000700002100030002000020230407",
    "0000800002100040006000020230408",
]
D = Decimal


def _inputs(spark, folder):
    with open(os.path.join(folder, "customers.csv"), "w", encoding="utf-8") as fh:
        fh.write(CUSTOMERS)
    with open(os.path.join(folder, "sales.txt"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(SALES) + "\n")
    customers = read_customer_csv(spark, os.path.join(folder, "customers.csv"))
    lines = read_sales_text(spark, os.path.join(folder, "sales.txt"))
    return customers, lines


def _part_lines(path):
    parts = [f for f in os.listdir(path) if f.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(path, parts[0]), encoding="utf-8") as fh:
        return fh.read().splitlines()


def test_batch_job_from_raw_files(spark, scratch_dir):
    customers, lines = _inputs(spark, scratch_dir)
    out = os.path.join(scratch_dir, "reports")
    result = run_sales_etl(spark, lines, customers, out, "csv", work_dir=os.path.join(scratch_dir, "work"))
    assert result.audit["lines_read"] == 8 and result.audit["lines_rejected"] == 0
    assert result.audit["customers_read"] == 2 and result.audit["orphan_rows"] == 0
    assert _part_lines(os.path.join(out, "customer_summary")) == [
        "customer_id,name,total_sales,sale_count,avg_ticket",
        "1,João Silva,2450.00,5,490.00",
        "2,Maria Souza,1100.00,3,366.67",
    ]
    assert _part_lines(os.path.join(out, "product_balance")) == [
        "product_id,total_sales,sale_count,avg_ticket",
        "10001,1450.00,3,483.33",
        "10002,1300.00,3,433.33",
        "10003,200.00,1,200.00",
        "10004,600.00,1,600.00",
    ]
    rows = result.customer_summary.orderBy("customer_id").collect()
    assert [(r["customer_id"], r["total_sales"]) for r in rows] == [(1, D("2450.00")), (2, D("1100.00"))]


def test_checks_and_export_from_raw_files(spark, scratch_dir):
    customer_rows, lines = _inputs(spark, scratch_dir)
    sales = load_sales(lines.select(F.lit(1).cast("bigint").alias("file_id"), F.lit(0).alias("line_no"), "value"))
    fence = exact_fence(sales)
    assert (fence.q1, fence.q3, fence.upper) == (D("300.00"), D("500.00"), D("800.00"))
    assert fence.outliers(sales).count() == 0
    totals = monthly_totals(sales)
    assert [(r["month"], r["total_sales"], r["pct_change"]) for r in monthly_change(totals).collect()] == [
        ("2023-04", D("3550.00"), None)
    ]
    assert monthly_alerts(totals).count() == 0
    out = os.path.join(scratch_dir, "detail")
    back = export_sales_detail(spark, sales, type_customers(customer_rows), out, "parquet")
    folders = sorted(f for f in os.listdir(out) if f.startswith("sale_date="))
    assert folders == [f"sale_date=2023-04-0{d}" for d in range(1, 9)]
    assert back.groupBy("sale_date").count().where("count <> 1").count() == 0


def test_batch_job_publishes_parquet_reports_equal_to_the_summaries(spark, scratch_dir):
    from duck_helpers import rows_of, sf_folder
    from tillroll.operators.summaries import customer_summary, product_balance
    from tillroll.sources.landed import read_customer_rows, read_sales_lines

    folder = sf_folder("odd")
    lines, customer_rows = read_sales_lines(spark, folder), read_customer_rows(spark, folder)
    out = os.path.join(scratch_dir, "reports")
    result = run_sales_etl(spark, lines, customer_rows, out, "parquet", work_dir=os.path.join(scratch_dir, "work"))
    sales, customers = load_sales(lines), type_customers(customer_rows)
    assert rows_of(result.customer_summary) == rows_of(customer_summary(sales, customers))
    assert rows_of(result.product_balance) == rows_of(product_balance(sales))
    for report in ("customer_summary", "product_balance"):
        parts = [f for f in os.listdir(os.path.join(out, report)) if f.startswith("part-")]
        assert len(parts) == 1
    ids = [r["product_id"] for r in spark.read.parquet(os.path.join(out, "product_balance")).collect()]
    assert ids == sorted(ids, key=lambda v: (v is not None, v))
