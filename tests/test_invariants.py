"""Invariants: exact round trips, ANSI mode independence, partitioning independence, counts that reconcile."""

import datetime
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from duck_helpers import rows_of, sf_folder
from tillroll.operators.audits import line_counts
from tillroll.operators.records import load_sales
from tillroll.plans import jobs
from tillroll.sources.landed import read_sales_lines

record = st.tuples(
    st.integers(0, 99999),
    st.integers(0, 99999),
    st.integers(0, 99999),
    st.integers(-9999999, 99999999),
    st.dates(datetime.date(1, 1, 1), datetime.date(9999, 12, 31)),
)


def encode(sale_id, customer_id, product_id, cents, day):
    amount = f"-{-cents:07d}" if cents < 0 else f"{cents:08d}"
    return f"{sale_id:05d}{customer_id:05d}{product_id:05d}{amount}{day.year:04d}{day.month:02d}{day.day:02d}"


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(record, min_size=1, max_size=40))
def test_encode_then_decode_is_identity(spark, records):
    lines = [encode(*r) for r in records]
    df = spark.createDataFrame([(1, i, v) for i, v in enumerate(lines)], "file_id long, line_no int, value string")
    got = {r["line_no"]: r for r in load_sales(df).collect()}
    for i, (sale_id, customer_id, product_id, cents, day) in enumerate(records):
        row = got[i]
        assert (row["sale_id"], row["customer_id"], row["product_id"]) == (sale_id, customer_id, product_id)
        assert row["amount"] == Decimal(cents).scaleb(-2)
        assert row["sale_date"] == day


def test_results_do_not_depend_on_ansi_mode(spark):
    folder = sf_folder("odd")
    names = ["load_sales", "load_customers", "customer_summary", "product_balance", "monthly_change", "orphan_reasons"]
    before = {n: rows_of(getattr(jobs, n)(spark, folder)) for n in names}
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        after = {n: rows_of(getattr(jobs, n)(spark, folder)) for n in names}
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
    assert before == after


def test_results_do_not_depend_on_partitioning(spark):
    folder = sf_folder("odd")
    names = ["customer_summary", "product_balance", "duplicate_sale_ids", "file_load_audit"]
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        one = {n: rows_of(getattr(jobs, n)(spark, folder)) for n in names}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    lines = read_sales_lines(spark, folder).repartition(13)
    spread = {n: rows_of(getattr(jobs, n)(spark, folder)) for n in names}
    assert one == spread
    assert rows_of(load_sales(lines)) == rows_of(jobs.load_sales(spark, folder))


def test_read_equals_loaded_plus_rejected(spark):
    counts = line_counts(read_sales_lines(spark, sf_folder("odd"))).collect()[0]
    assert counts["lines_read"] == counts["lines_loaded"] + counts["lines_rejected"]
    assert counts["lines_with_null_field"] <= counts["lines_loaded"]
