"""Consolidated sales and the reports on them: repeats, restated months, scores, cohorts, baskets, recommendations."""

import datetime
import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from duck_helpers import assert_same, duck, rows_of, sf_folder
from tillroll.operators import baskets, consolidation, loyalty, recommendations
from tillroll.operators.customers import customer_master, type_customers
from tillroll.operators.ranks import values_at_ranks
from tillroll.operators.records import load_sales
from tillroll.operators.restatement import month_close_restatement
from tillroll.plans import jobs
from tillroll.sources.landed import read_customer_rows, read_sales_files, read_sales_lines

LINES = "file_id long, line_no int, value string"
FILES = "file_id long, file_name string, landed_at timestamp"
SALES = "file_id long, line_no int, sale_id long, customer_id long, product_id long, amount decimal(18,2), sale_date date"


def record(sale=1, customer=7, product=10001, cents=1000, day="20230115"):
    return f"{sale:05d}{customer:05d}{product:05d}{cents:08d}{day}"


def landed(*parts):
    return datetime.datetime(*parts, tzinfo=datetime.timezone.utc)


def sales_frame(spark, purchases):
    """Made-up sales from (customer, product, date) tuples, each worth one unit of money."""
    rows = [(1, i, i, c, p, Decimal(1), d) for i, (c, p, d) in enumerate(purchases)]
    return spark.createDataFrame(rows, SALES)


# Repeats ----------------------------------------------------------------


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_kept_and_removed_rows_are_all_rows(spark, folder):
    lines, files = read_sales_lines(spark, sf_folder(folder)), read_sales_files(spark, sf_folder(folder))
    removed = consolidation.removed_sales(lines, files)
    assert_same(removed, duck(sf_folder(folder)), consolidation.REMOVED_SALES_SQL)
    kept = consolidation.consolidated_sales(lines, files)
    assert rows_of(kept) + rows_of(removed.drop("reason")) == rows_of(load_sales(lines))


def test_each_removed_row_gets_the_first_reason(spark, monkeypatch):
    monkeypatch.setattr(consolidation, "COPIES_AT_ONCE", 3)
    files = [(1, "a", landed(2023, 1, 2)), (2, "a", landed(2023, 1, 3)), (3, "b", landed(2023, 1, 2)), (4, "b", landed(2023, 1, 2))]
    lines = [(1, 1, record()), (1, 1, record()), (2, 1, record())]  # the first delivery of a goes as a whole
    lines += [(3, 1, record())]  # b was sent twice at once; the higher id counts, though it is empty
    lines += [(9, 2, record())] * 8 + [(9, 5, record())] * 2  # an unlisted delivery: copies, and a repeated record
    lines += [(9, 6, record(cents=0)), (9, 7, record(cents=0, sale=2))]
    lines, files = spark.createDataFrame(lines, LINES), spark.createDataFrame(files, FILES)
    kept = [(r.file_id, r.line_no) for r in consolidation.consolidated_sales(lines, files).collect()]
    assert sorted(kept) == [(2, 1), (9, 2), (9, 6), (9, 7)]
    removed = Counter((r.file_id, r.line_no, r.reason) for r in consolidation.removed_sales(lines, files).collect())
    assert removed == {
        (1, 1, "superseded"): 2,
        (3, 1, "superseded"): 1,
        (9, 2, "reloaded"): 7,
        (9, 5, "reloaded"): 1,
        (9, 5, "repeated"): 1,
    }


def test_copied_input_rows_change_nothing(spark):
    lines, files = read_sales_lines(spark, sf_folder("odd")), read_sales_files(spark, sf_folder("odd"))
    once = consolidation.consolidated_sales(lines, files)
    assert rows_of(consolidation.consolidated_sales(lines.union(lines), files)) == rows_of(once)


def test_job_writes_both_tables(spark, scratch_dir):
    sales = jobs.consolidated_sales(spark, sf_folder("sf0.001"), f"{scratch_dir}/out")
    removed = spark.read.parquet(f"{scratch_dir}/out/removed")
    assert sales.count() + removed.count() == jobs.load_sales(spark, sf_folder("sf0.001")).count()
    assert {r.reason for r in removed.select("reason").distinct().collect()} <= {"superseded", "reloaded", "repeated"}


# Restated months ----------------------------------------------------------


def test_a_month_counts_the_version_that_was_there_at_its_close(spark):
    files = [
        (1, "corrected", landed(2023, 2, 1)),
        (2, "corrected", landed(2023, 2, 10)),
        (3, "unchanged", landed(2023, 2, 1)),
        (4, "unchanged", landed(2023, 2, 20)),
        (5, "late", landed(2023, 2, 6)),  # the very instant of the close is too late
        (6, "last", landed(2023, 3, 6)),
    ]
    lines = [(1, 1, record(cents=1000)), (2, 1, record(cents=700)), (3, 1, record(cents=50)), (4, 1, record(cents=50))]
    lines += [(5, 1, record(cents=9)), (5, 2, record(cents=9)), (6, 1, record(day="20230201")), (6, 2, record(day="20230301"))]
    lines += [(7, 1, record(cents=123)), (6, 3, record(day="00000000"))]  # an unlisted delivery, an undated sale
    found = month_close_restatement(spark.createDataFrame(lines, LINES), spark.createDataFrame(files, FILES)).collect()
    money = {r.month: (r.closed_total, r.current_total, r.restatement) for r in found}
    assert money == {
        "2023-01": (Decimal("10.50"), Decimal("7.59"), Decimal("-2.91")),
        "2023-02": (Decimal(0), Decimal(10), Decimal(10)),
    }


# Customers ------------------------------------------------------------------


def test_customer_master_does_not_depend_on_row_order_or_repeats(spark):
    rows = read_customer_rows(spark, sf_folder("odd"))
    once = customer_master(type_customers(rows))
    shuffled = rows.union(rows).orderBy(F.xxhash64("name", "birth_date")).repartition(5)
    assert rows_of(customer_master(type_customers(shuffled))) == rows_of(once)
    assert once.count() == once.select("customer_id").distinct().count()


def test_names_are_cleaned_and_come_with_their_own_birth_date(spark):
    day = datetime.date(1980, 1, 2)
    # Made-up names: a decomposed accent, blanks of several kinds, nothing but blanks.
    rows = [
        (1, " José  \t Lima　", None),
        (1, "José Lima", day),
        (2, " \u0085 ", day),
        (2, "Ana", None),
        (3, "ANA", None),
        (3, "Ana", None),
        (None, "nobody", day),
        (4, "a​b\u001fc", None),
    ]
    found = {r.customer_id: tuple(r)[1:] for r in customer_master(spark.createDataFrame(rows, "customer_id long, name string, birth_date date")).collect()}
    assert found == {1: ("José Lima", day, False), 2: ("Ana", None, False), 3: ("ANA", None, True), 4: ("a​b\u001fc", None, False)}


def test_ranks_match_a_sorted_list(spark):
    rng = random.Random(1)
    values = [rng.choice([None, rng.randrange(20), rng.randrange(10_000)]) for _ in range(2000)]
    ordered = sorted(values, key=lambda v: (v is not None, v or 0))
    df = spark.createDataFrame([(v,) for v in values], "v long").repartition(9)
    ranks = [1, 2, 600, 601, 1000, 1500, 1999, 2000]
    assert values_at_ranks(df, "v", lambda n: ranks) == (2000, [ordered[r - 1] for r in ranks])
    assert values_at_ranks(df.limit(0), "v", lambda n: ranks) == (0, [])


def test_scores_with_ties_and_missing_totals(spark):
    rng = random.Random(2)
    day = datetime.date(2023, 1, 1)
    rows = []
    for customer in range(57):
        for i in range(rng.choice([1, 1, 1, 2, 5])):
            amount = None if customer % 4 == 0 else Decimal(rng.randrange(-3, 6))
            rows.append((1, len(rows), i, customer, 1, amount, day + datetime.timedelta(rng.randrange(4))))
    rows.append((1, 999, 1, 5, 1, Decimal(1000), datetime.date(2032, 1, 1)))  # mistyped into the future
    found = loyalty.customer_rfm(spark.createDataFrame(rows, SALES), datetime.date(2023, 2, 1)).collect()
    assert len(found) == 57
    for column, scored in (("last_sale_date", "recency_score"), ("sale_count", "frequency_score"), ("total_sales", "monetary_score")):
        def key(r, column=column):
            return (r[column] is not None, r[column] or 0)

        for r in found:
            k = sum(key(other) <= key(r) for other in found)
            assert r[scored] == -(-5 * k // len(found))


def test_cohorts_cover_every_month(spark):
    folder = sf_folder("odd")
    rows = jobs.customer_retention(spark, folder).collect()
    cohorts = {}
    for r in rows:
        cohorts.setdefault(r.cohort_month, []).append(r)
    for cells in cohorts.values():
        assert sorted(r.months_since for r in cells) == list(range(len(cells)))
        assert next(r.retention for r in cells if r.months_since == 0) == 1.0
    assert sum(cells[0].cohort_size for cells in cohorts.values()) == jobs.customer_rfm(spark, folder).count()


# Baskets ----------------------------------------------------------------------


def test_a_huge_basket_is_paired_in_parts(spark, monkeypatch):
    monkeypatch.setattr(baskets, "PART", 10)
    day = datetime.date(2023, 1, 1)
    visits = [(1, p, day) for p in range(95)] + [(2, 3, day), (2, 4, day), (2, 4, day), (3, 4, day), (baskets.WALK_IN, 3, day)]
    found = {(r.product_a, r.product_b): r for r in baskets.product_affinity(sales_frame(spark, visits)).collect()}
    assert set(found) == {(a, b) for a in range(95) for b in range(a + 1, 95)}
    pair = found[3, 4]
    assert (pair.baskets_both, pair.baskets_a, pair.baskets_b) == (2, 2, 3)
    assert pair.lift == pytest.approx(2 * 3 / (2 * 3))


def test_recommendations_beat_the_best_sellers_on_held_out_purchases(spark):
    rng = random.Random(3)
    day = datetime.date(2023, 1, 1)
    # Made-up tastes: every customer buys from one of five ranges of products, and some best sellers.
    tastes = {c: [10 + 30 * (c % 5) + i for i in rng.sample(range(30), 12)] for c in range(150)}
    held_out = {c: set(products[:3]) for c, products in tastes.items()}
    seen = [(c, p, day) for c, products in tastes.items() for p in [*products[3:], *rng.sample(range(10), 4)]]
    found = recommendations.product_recommendations(sales_frame(spark, seen), top=10).collect()
    bought = {(c, p) for c, p, _ in seen}
    assert not any((r.customer_id, r.product_id) in bought for r in found)
    assert {r.rank for r in found if r.customer_id == 0} == set(range(1, 11))
    hits = sum(r.product_id in held_out[r.customer_id] for r in found)
    popular = [p for p, _ in Counter(p for _, p, _ in seen).most_common()]
    by_popularity = sum(p in held_out[c] for c in tastes for p in [p for p in popular if (c, p) not in bought][:10])
    assert hits > 2 * by_popularity


def test_no_sales_give_no_rows(spark):
    none = sales_frame(spark, [])
    today = datetime.date(2023, 1, 1)
    for df in (
        loyalty.customer_rfm(none, today),
        loyalty.customer_retention(none, None),
        baskets.product_affinity(none),
        recommendations.product_recommendations(none),
        month_close_restatement(spark.createDataFrame([], LINES), spark.createDataFrame([], FILES)),
    ):
        assert df.count() == 0


def test_daily_balance_adds_up_and_rejects_unknown_formats(spark, scratch_dir):
    folder = sf_folder("sf0.001")
    daily = jobs.daily_product_balance(spark, folder, f"{scratch_dir}/daily")
    summed = daily.groupBy("product_id").agg(F.sum("total_sales").cast("decimal(38,2)"), F.sum("sale_count"))
    assert rows_of(summed) == rows_of(jobs.product_balance(spark, folder).drop("avg_ticket"))
    with pytest.raises(ValueError):
        jobs.daily_product_balance(spark, folder, f"{scratch_dir}/daily", "CSV")
    assert daily.count() > 0  # the refused run left the report alone
