"""Product classes, recovered and shared sales, people with several ids, and the chance of another purchase."""

import datetime
import random
import unicodedata
from collections import Counter
from decimal import Decimal

import pytest

from duck_helpers import duck, duck_rows, rows_of, sf_folder
from tillroll.operators import people, repurchase, sharing
from tillroll.operators.assortment import product_abc
from tillroll.operators.links import connected
from tillroll.operators.recovery import recovered_sales
from tillroll.plans import jobs

LINES = "file_id long, line_no int, value string"
SALES = "file_id long, line_no int, sale_id long, customer_id long, product_id long, amount decimal(18,2), sale_date date"
CUSTOMERS = "customer_id long, name string, birth_date date"
DAY = datetime.date(2023, 1, 1)


def sales_of(spark, rows):
    """Made-up sales from (customer, product, amount, date) tuples."""
    return spark.createDataFrame([(1, i, i, c, p, None if a is None else Decimal(a), d) for i, (c, p, a, d) in enumerate(rows)], SALES)


# Product classes ----------------------------------------------------------------


def test_equal_totals_share_a_class_and_the_limits_are_exact(spark):
    totals = {1: 50, 2: 15, 3: 15, 4: 15, 5: 5, 6: 0, 7: -3, 8: None}
    found = {r.product_id: (r.cumulative_share, r.abc_class) for r in product_abc(sales_of(spark, [(1, p, a, DAY) for p, a in totals.items()])).collect()}
    assert found[1] == (50, "A")
    assert found[2] == found[3] == found[4] == (95, "A")
    assert found[5] == (100, "C")  # exactly 95 percent are sold by others
    assert found[6] == found[7] == (100, "C")
    assert found[8] == (None, "C")


def test_products_without_revenue_have_no_share(spark):
    assert [tuple(r)[2:] for r in product_abc(sales_of(spark, [(1, 1, -5, DAY)])).collect()] == [(None, "C")]
    assert product_abc(sales_of(spark, [])).count() == 0


# Recovered sales ------------------------------------------------------------------


def test_records_are_recovered_from_glued_and_padded_lines(spark):
    def record(sale):
        return f"{sale:05d}0000710001{1000:08d}20230115"

    bad = record(3)[:-8] + "20230230"
    lines = [
        (1, 1, record(1) + record(2) + "  "),
        (1, 1, record(1) + record(2) + "  "),  # the line stored twice
        (1, 2, record(2)),  # has a line of its own
        (1, 3, record(4) + " " * 40),
        (1, 4, record(4) + record(4)),  # found before
        (1, 5, record(5) + "x"),
        (1, 6, record(6) + bad + record(7)),
        (1, 7, ""),
        (1, 8, record(8)[:-1]),
        (2, 1, record(1) + " "),  # another delivery counts on its own
    ]
    found = [(r.file_id, r.line_no, r.record_no, r.sale_id) for r in recovered_sales(spark.createDataFrame(lines, LINES)).collect()]
    assert sorted(found) == [(1, 1, 1, 1), (1, 3, 1, 4), (1, 6, 1, 6), (1, 6, 3, 7), (2, 1, 1, 1)]
    assert recovered_sales(spark.createDataFrame([], LINES)).count() == 0


# Shared sales ---------------------------------------------------------------------


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_shared_sales_match_with_one_token_for_each_customer(spark, folder):
    path = sf_folder(folder)
    rows = jobs.shareable_sales(spark, path, "one secret").collect()
    wanted = duck_rows(duck(path), sharing.SHAREABLE_SALES_SQL)
    ids = {i for i, *_ in wanted}
    tokens = {r.id: r.token for r in spark.createDataFrame([(i,) for i in ids], "id long").select("id", sharing.customer_token("id", "one secret").alias("token")).collect()}
    assert len(set(tokens.values())) == len(ids) and tokens.get(None) is None
    found = rows_of(spark.createDataFrame(rows, "token string, year int, product long, amount decimal(18,2), day date"))
    assert found == Counter({(tokens[i], *rest): n for (i, *rest), n in wanted.items()})


def test_tokens_depend_on_the_secret_alone(spark):
    ids = spark.createDataFrame([(7,), (-7,), (99999,), (None,)], "id long")
    one, again, other = ([r[0] for r in ids.select(sharing.customer_token("id", s)).collect()] for s in ("a", "a", "b"))
    assert one == again and one[3] is None
    assert not set(one[:3]) & set(other[:3])


def test_rare_and_conflicting_birth_years_are_left_out(spark):
    born = [(c, "x", datetime.date(1980, 1, 1 + c)) for c in range(3)] + [(0, "y", datetime.date(1980, 5, 5))]
    born += [(3, "x", datetime.date(1990, 1, 1)), (4, "x", datetime.date(1980, 1, 1)), (4, "x", datetime.date(1981, 1, 1)), (5, "x", datetime.date(1990, 1, 1))]
    sales = sales_of(spark, [(c, 1, 1, DAY) for c in [0, 0, 1, 2, 3, 4, None]])  # customer 5 never bought
    found = sharing.shareable_sales(sales, spark.createDataFrame(born, CUSTOMERS), "s", 2).collect()
    assert Counter(r.birth_year for r in found) == {1980: 4, None: 3}


# People with several ids ------------------------------------------------------------


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def persons(rows, max_edits):
    """People by comparing all pairs of rows."""

    def plain(name):
        marked = unicodedata.normalize("NFD", (name or "").lower())
        return " ".join("".join(c for c in marked if unicodedata.category(c) != "Mn").split())

    root = {c: c for c, _, _ in rows if c is not None}
    rows = [(c, plain(n), b) for c, n, b in rows if c is not None and b and plain(n)]
    for c, name, born in rows:
        for d, other, day in rows:
            if born == day and root[c] != root[d] and edits(name, other) <= max_edits:
                low, high = sorted((root[c], root[d]))
                root = {k: low if r == high else r for k, r in root.items()}
    size = Counter(root.values())
    return {c: (r, size[r]) for c, r in root.items()}


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_people_match_comparing_all_pairs(spark, max_edits):
    rng = random.Random(max_edits)
    rows = [(900, None, DAY), (901, " ", DAY), (902, "Ana", None), (903, "Ana", None), (None, "Ana", DAY), (904, "é", DAY), (905, "", DAY)]
    for customer in range(150):  # made-up names, a few letters apart
        name = "".join(rng.choice("abÁá ") for _ in range(rng.randrange(1, 9)))
        rows.append((customer // rng.choice([1, 1, 2]), name, rng.choice([DAY, DAY, datetime.date(1980, 1, 1)]) if customer % 9 else None))
    rows += [(300 + i, "x" * (i + 10), DAY) for i in range(12)]  # a chain whose ends are far apart
    df = spark.createDataFrame(rows + rows[:20], CUSTOMERS).repartition(5)
    assert {r.customer_id: (r.person_id, r.id_count) for r in people.customer_identities(df, max_edits).collect()} == persons(rows, max_edits)


def test_long_chains_and_stars_are_connected(spark):
    chain = random.Random(5).sample(range(100, 200), 30)
    pairs = [*zip(chain, chain[1:]), (7, 7), (9, 8), (8, 9), (1, 2), (2, 3), (3, 1), *[(50, n) for n in range(51, 80)], (79, 40)]
    found = {r.node: r.root for r in connected(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert found == dict.fromkeys(chain, min(chain)) | {8: 8, 9: 8, 1: 1, 2: 1, 3: 1} | dict.fromkeys([40, *range(50, 80)], 40)
    assert connected(spark.createDataFrame([], "a long, b long")).count() == 0


# The chance of another purchase -------------------------------------------------------


def squared_error(found, back):
    return sum((p - (c in back)) ** 2 for c, p in found.items()) / len(found)


def test_estimates_beat_the_average_and_do_not_see_the_future(spark):
    rng = random.Random(4)
    as_of = datetime.date(2023, 6, 1)
    # Made-up customers: some come weekly, some once a year, and some stopped coming.
    rows = []
    for customer in range(1000):
        gap, until = rng.choice([7, 40, 150, 400]), rng.choice([900, 900, rng.randrange(900)])
        day = rng.expovariate(1 / gap)
        while day < until:
            rows.append((customer, 1, 1, datetime.date(2021, 3, 1) + datetime.timedelta(int(day))))
            day += rng.expovariate(1 / gap)
    past = [r for r in rows if r[3] <= as_of]
    found = {r.customer_id: r.probability for r in repurchase.customer_repurchase(sales_of(spark, rows), as_of).collect()}
    assert found == {r.customer_id: r.probability for r in repurchase.customer_repurchase(sales_of(spark, past), as_of).collect()}
    assert set(found) == {c for c, *_ in past} and all(0 <= p <= 1 for p in found.values())
    back = {c for c, _, _, d in rows if as_of < d <= as_of + datetime.timedelta(90)} & set(found)
    share = len(back) / len(found)
    assert squared_error(found, back) < 0.6 * squared_error(dict.fromkeys(found, share), back)


def test_without_a_past_the_chance_is_even(spark):
    assert [r.probability for r in repurchase.customer_repurchase(sales_of(spark, [(1, 1, 1, DAY)]), DAY).collect()] == [0.5]
    assert repurchase.customer_repurchase(sales_of(spark, []), None).count() == 0


def test_landed_customers_all_get_a_chance(spark):
    found = jobs.customer_repurchase(spark, sf_folder("odd"))
    assert found.where("probability IS NULL OR probability < 0 OR probability > 1").count() == 0
    assert found.count() == found.select("customer_id").distinct().count() > 0
