"""Edge cases: bad field content, join keys, outliers, the monthly series, sinks and the gate."""

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll.operators.audits import GateFailed, enforce_gate, input_gate, line_counts
from tillroll.operators.customers import customer_rejects, type_customers
from tillroll.operators.enrich import enrich_sales, orphan_count, orphan_reasons, orphan_sales
from tillroll.operators.monthly import monthly_alerts, monthly_change
from tillroll.operators.quartiles import approx_fence, exact_fence
from tillroll.operators.records import bad_field_lines, load_sales, rejected_lines
from tillroll.operators.summaries import customer_summary, product_balance
from tillroll.plans.etl import StageError, run_sales_etl
from tillroll.plans.exports import export_sales_detail
from tillroll.sinks.files import publish_report, read_dataset

D = Decimal


def lines_df(spark, values):
    return spark.createDataFrame([(1, i + 1, v) for i, v in enumerate(values)], "file_id long, line_no int, value string")


# Right-length lines with bad content: every bad field becomes NULL alone.
BAD_CONTENT = [
    "0000900002100050001239920230501",
    "0001000002100050001X39920230501",
    "0001100002100050001239920230231",
    "ABCDE00002100050001000020230501",
    "000120000210005-000500020230501",
    "000130000210005????????20230501",
]


def test_bad_fields_are_null_and_rows_are_kept(spark):
    rows = {r["line_no"]: r for r in load_sales(lines_df(spark, BAD_CONTENT)).collect()}
    assert rows[1]["amount"] == D("123.99") and str(rows[1]["sale_date"]) == "2023-05-01"
    assert rows[2]["amount"] is None and rows[2]["sale_id"] == 10
    assert rows[3]["sale_date"] is None and rows[3]["amount"] == D("123.99")
    assert rows[4]["sale_id"] is None and rows[4]["amount"] == D("100.00")
    assert rows[5]["amount"] == D("-50.00")
    assert rows[6]["amount"] is None


def test_non_ascii_digits_blanks_and_signs(spark):
    # Made-up damaged records for the test.
    values = [
        "00001     100010000100020230501",  # blank customer id
        "000020000110001   0100020230501",  # blanks before the amount digits
        "00003000011000100001000２0230501",  # full-width digit in the date
        "0000400001100010000١00020230501",  # Arabic-Indic digit in the amount
        "0000500001000000000100000000000",  # product 00000 and date 00000000
        "0000600001100010000100020990101",  # typo year far in the future
    ]
    rows = {r["line_no"]: r for r in load_sales(lines_df(spark, values)).collect()}
    assert rows[1]["customer_id"] is None
    assert rows[2]["amount"] == D("10.00")
    assert rows[3]["sale_date"] is None
    assert rows[4]["amount"] is None
    assert rows[5]["product_id"] == 0 and rows[5]["sale_date"] is None
    assert str(rows[6]["sale_date"]) == "2099-01-01"


def test_product_balance_of_bad_content_and_half_cent_tie(spark):
    row = product_balance(load_sales(lines_df(spark, BAD_CONTENT))).collect()[0]
    assert (row["product_id"], row["total_sales"], row["sale_count"], row["avg_ticket"]) == (
        10005,
        D("297.98"),
        5,
        D("74.50"),
    )


def test_length_rule_counts_and_quarantine(spark):
    values = BAD_CONTENT + ["", "0" * 30, "0" * 32]
    lines = lines_df(spark, values)
    counts = line_counts(lines).collect()[0]
    assert (counts["lines_read"], counts["lines_rejected"], counts["lines_loaded"]) == (9, 3, 6)
    assert counts["lines_with_null_field"] == 4
    quarantine = rejected_lines(lines).collect()
    assert sorted(r["line_length"] for r in quarantine) == [0, 30, 32]
    bad = {r["line_no"]: r["bad_fields"] for r in bad_field_lines(lines).collect()}
    assert bad == {2: ["amount"], 3: ["sale_date"], 4: ["sale_id"], 6: ["amount"]}


def test_length_counts_code_points_not_bytes(spark):
    line = "0000100001100010000100020230501"
    accented = "é" + line[1:]
    lines = lines_df(spark, [line, accented, line + " "])
    assert [r["line_no"] for r in load_sales(lines).orderBy("line_no").collect()] == [1, 2]


def test_customer_typing_and_rejects(spark):
    raw = spark.createDataFrame(
        [
            (" 42", "Ana", "1980-05-12"),
            ("00042", "ANA ", "12/05/1980"),
            ("42.0", "x", None),
            ("C42", None, "1980-02-30"),
            (None, "y", "0000-00-00"),
            ("7", "", " 1975-03-09 "),
            ("8", "z", ""),
        ],
        "customer_id string, name string, birth_date string",
    )
    typed = type_customers(raw).collect()
    assert [r["customer_id"] for r in typed] == [42, 42, None, None, None, 7, 8]
    assert str(typed[0]["birth_date"]) == "1980-05-12"
    assert typed[1]["birth_date"] is None and typed[1]["name"] == "ANA "
    reasons = [(r["customer_id"], r["reason"]) for r in customer_rejects(raw).collect()]
    assert reasons == [
        ("00042", "bad_birth_date"),
        ("42.0", "bad_id"),
        ("C42", "bad_id"),
        (None, "bad_id"),
        ("7", "bad_birth_date"),
        ("8", "bad_birth_date"),
    ]


def _join_case(spark):
    customers = spark.createDataFrame(
        [(1, "Ana", None), (2, None, None), (3, "Caio", None), (3, "Caio", None), (4, "Duda", None)],
        "customer_id long, name string, birth_date date",
    )
    sales = spark.createDataFrame(
        [(1, 1, 7, D("10")), (2, 2, 7, D("20")), (3, 3, 7, D("30")), (4, 9, 7, D("40")), (5, None, 7, D("50"))],
        "sale_id long, customer_id long, product_id long, amount decimal(18,2)",
    )
    return sales, customers


def test_join_fans_out_and_keeps_orphans(spark):
    sales, customers = _join_case(spark)
    assert enrich_sales(sales, customers).count() == 6
    counts = orphan_count(sales, customers).collect()[0]
    assert (counts["null_name_rows"], counts["unmatched_sales"]) == (3, 2)
    assert sorted(r["sale_id"] for r in orphan_sales(sales, customers).collect()) == [4, 5]
    reasons = {r["reason"]: (r["sale_rows"], r["amount_total"]) for r in orphan_reasons(sales, customers).collect()}
    assert reasons == {
        "null_customer_id": (1, D("50")),
        "unknown_customer": (1, D("40")),
        "unnamed_customer": (1, D("20")),
    }


def test_customer_summary_groups_by_id_and_name(spark):
    sales, customers = _join_case(spark)
    got = sorted(
        ((r[0] if r[0] is not None else -1), r[1] or "", r[2], r[3], r[4])
        for r in customer_summary(sales, customers).collect()
    )
    assert got == [
        (-1, "", D("50"), 1, D("50")),
        (1, "Ana", D("10"), 1, D("10")),
        (2, "", D("20"), 1, D("20")),
        (3, "Caio", D("60"), 2, D("30")),
        (9, "", D("40"), 1, D("40")),
    ]


def amounts_df(spark, amounts):
    rows = [(i, None if a is None else D(str(a))) for i, a in enumerate(amounts)]
    return spark.createDataFrame(rows, "sale_id long, amount decimal(18,2)")


@pytest.mark.parametrize(
    "amounts,q1,q3,outliers",
    [
        ([10, 20, 30, 40, 50, 60, 70, 1000], 20, 60, [1000]),
        ([10, 20, 30, 40, 50, 60, 70, 120], 20, 60, []),
        ([-1000, 20, 30, 40, 50, 60, 70, 80], 20, 60, []),
        ([5, 5, 5, 5, 5, 5, 5, 900], 5, 5, []),
        ([None, 3, None, 1, 2, 4], 1, 3, []),
    ],
)
def test_exact_quartiles_and_strict_upper_fence(spark, amounts, q1, q3, outliers):
    df = amounts_df(spark, amounts)
    fence = exact_fence(df, 1.5)
    assert (fence.q1, fence.q3) == (D(q1), D(q3))
    assert sorted(r["amount"] for r in fence.outliers(df).collect()) == [D(o) for o in outliers]


def test_quartiles_of_nothing_are_null_and_flag_nothing(spark):
    for amounts in ([], [None, None]):
        df = amounts_df(spark, amounts) if amounts else spark.createDataFrame([], "sale_id long, amount decimal(18,2)")
        fence = exact_fence(df)
        assert fence.n == 0 and fence.q1 is None and fence.upper is None
        assert fence.outliers(df).count() == 0
        assert approx_fence(df).n == 0


def test_exact_quartiles_match_brute_force_on_wide_skewed_values(spark):
    import random

    rnd = random.Random(7)
    # Made-up amounts for the test: a heavy repeated value, wide spread and negatives.
    values = [rnd.choice([1999, 1999, 1999, rnd.randint(-99999999, 99999999), rnd.randint(0, 500)]) for _ in range(3000)]
    df = amounts_df(spark, [D(v) / 100 for v in values])
    fence = exact_fence(df)
    ordered = sorted(values)
    n = len(ordered)
    assert fence.q1 == D(ordered[-(-n // 4) - 1]) / 100
    assert fence.q3 == D(ordered[-(-3 * n // 4) - 1]) / 100


def _totals(spark, rows):
    return spark.createDataFrame([(m, None if t is None else D(t)) for m, t in rows], "month string, total_sales decimal(38,2)")


def test_monthly_change_gaps_zero_and_strict_threshold(spark):
    totals = _totals(spark, [("2023-01", "100"), ("2023-02", "150"), ("2023-04", "30"), ("2023-05", "0"), ("2023-06", "40")])
    change = {r["month"]: r["pct_change"] for r in monthly_change(totals).collect()}
    assert change == {"2023-01": None, "2023-02": 50.0, "2023-04": -80.0, "2023-05": -100.0, "2023-06": None}
    alerts = {r["month"]: r["previous_total"] for r in monthly_alerts(totals, 50).collect()}
    assert alerts == {"2023-04": D("150"), "2023-05": D("30")}


def test_undated_month_sorts_first_and_is_the_baseline(spark):
    totals = _totals(spark, [(None, "400"), ("2023-01", "100"), ("2023-02", "150")])
    change = {r["month"]: r["pct_change"] for r in monthly_change(totals).collect()}
    assert change[None] is None and change["2023-01"] == -75.0
    assert "2023-01" in {r["month"] for r in monthly_alerts(totals, 50).collect()}


def test_report_is_one_sorted_file_and_overwrites(spark, scratch_dir):
    from tillroll.plans.etl import PRODUCT_BALANCE_SCHEMA

    path = os.path.join(scratch_dir, "report")
    first = spark.createDataFrame([(3, D("1"), 1, D("1")), (1, D("2"), 1, D("2"))], PRODUCT_BALANCE_SCHEMA)
    second = spark.createDataFrame(
        [(5, D("1"), 1, D("1")), (None, D("1"), 1, D("1")), (2, D("2"), 1, D("2"))], PRODUCT_BALANCE_SCHEMA
    ).repartition(3)
    publish_report(first, path, "csv", ["product_id"])
    publish_report(second, path, "csv", ["product_id"])
    parts = [f for f in os.listdir(path) if f.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(path, parts[0]), encoding="utf-8") as fh:
        ids = [line.split(",")[0] for line in fh.read().splitlines()[1:]]
    assert ids == ["", "2", "5"]
    assert read_dataset(spark, path, "csv", PRODUCT_BALANCE_SCHEMA).count() == 3


def test_gate_reasons_in_order(spark):
    empty_lines = spark.createDataFrame([], "file_id long, line_no int, value string")
    no_customers = spark.createDataFrame([], "customer_id string, name string, birth_date string")
    some_customers = spark.createDataFrame([("1", "a", None)], "customer_id string, name string, birth_date string")
    short_lines = lines_df(spark, ["short", ""])
    good_lines = lines_df(spark, ["0000100001100010000100020230501"])
    assert input_gate(good_lines, no_customers).collect()[0]["reason"] == "no_customers"
    assert input_gate(empty_lines, some_customers).collect()[0]["reason"] == "no_sales"
    assert input_gate(short_lines, some_customers).collect()[0]["reason"] == "no_valid_sales"
    row = input_gate(good_lines, some_customers).collect()[0]
    assert row["passed"] and row["reason"] is None
    with pytest.raises(GateFailed):
        enforce_gate(input_gate(short_lines, some_customers))


def test_failed_gate_leaves_earlier_output_untouched(spark, scratch_dir):
    customers = spark.createDataFrame([("1", "Ana", "1980-01-01")], "customer_id string, name string, birth_date string")
    good = lines_df(spark, ["0000100001100010000100020230501"])
    out = os.path.join(scratch_dir, "reports")
    work = os.path.join(scratch_dir, "work")
    run_sales_etl(spark, good, customers, out, "csv", work_dir=work + "1")
    before = sorted(os.listdir(os.path.join(out, "customer_summary")))
    with pytest.raises(StageError) as err:
        run_sales_etl(spark, lines_df(spark, ["bad"]), customers, out, "csv", work_dir=work + "2")
    assert err.value.stage == "validate"
    assert sorted(os.listdir(os.path.join(out, "customer_summary"))) == before
    with pytest.raises(StageError) as err:
        run_sales_etl(spark, good, customers, out, "json", work_dir=work + "3")
    assert err.value.stage == "validate"


def test_partitioned_export_replaces_everything_and_prunes(spark, scratch_dir):
    customers = spark.createDataFrame([(1, "Ana", None)], "customer_id long, name string, birth_date date")
    first = load_sales(lines_df(spark, ["0000100001100010000100020230501", "0000200001100010000100020230502"]))
    second = load_sales(lines_df(spark, ["0000300001100010000100020230503", "0000400001100010000100000000000"]))
    out = os.path.join(scratch_dir, "detail")
    export_sales_detail(spark, first, customers, out, "csv")
    back = export_sales_detail(spark, second, customers, out, "csv")
    folders = sorted(f for f in os.listdir(out) if f.startswith("sale_date="))
    assert folders == ["sale_date=2023-05-03", "sale_date=__HIVE_DEFAULT_PARTITION__"]
    assert sorted(r["sale_id"] for r in back.collect()) == [3, 4]
    one_day = back.where(F.col("sale_date") == F.lit("2023-05-03").cast("date"))
    plan = one_day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "sale_date" in plan
    assert one_day.count() == 1


def test_fence_with_a_finer_multiplier_is_exact_in_the_filter(spark):
    df = amounts_df(spark, [10, 20, 30, 40, 50, 60, 70, "110.00", "110.01"])
    fence = exact_fence(df, 1.0001)
    assert (fence.q1, fence.q3) == (D("30"), D("70"))
    assert fence.upper == D("70") + D("1.0001") * D("40")
    assert [r["amount"] for r in fence.outliers(df).collect()] == [D("110.01")]
    row = fence.frame(spark).collect()[0]
    assert row["upper_fence"] == D("110.004")


def test_age_on_the_sale_date_counts_birthdays_exactly(spark):
    from tillroll.operators.demographics import age_band, age_on

    rows = [
        ("2024-05-12", "1980-05-12", 44, "35_44"),
        ("2024-05-11", "1980-05-12", 43, "35_44"),
        ("2023-02-28", "2000-02-29", 22, "18_24"),
        ("2023-03-01", "2000-02-29", 23, "18_24"),
        ("2020-01-01", "2030-01-01", -10, "unknown"),
        ("2024-01-01", None, None, "unknown"),
        ("2024-01-01", "1950-06-30", 73, "65_plus"),
    ]
    df = spark.createDataFrame([(r[0], r[1]) for r in rows], "day string, birth string").select(
        F.to_date("day").alias("day"), F.to_date("birth").alias("birth")
    )
    got = df.select(age_on(F.col("day"), F.col("birth")).alias("age")).select("age", age_band(F.col("age")).alias("band"))
    assert [(r["age"], r["band"]) for r in got.collect()] == [(r[2], r[3]) for r in rows]


@pytest.mark.parametrize("n", [1, 10, 1000])
def test_sketched_quartiles_of_few_amounts_are_exact(spark, n):
    df = spark.createDataFrame([(D(i * 7 % n) / 4,) for i in range(n)], "amount decimal(18,2)").repartition(3)
    sketched, exact = approx_fence(df), exact_fence(df)
    assert (sketched.n, sketched.q1, sketched.q3) == (exact.n, exact.q1, exact.q3)
