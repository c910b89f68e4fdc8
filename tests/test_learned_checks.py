"""The learned checks: held-out forecast accuracy, a planted spike, planted anomalous sales."""

import datetime
import math
import random
from decimal import Decimal

from pyspark.sql import functions as F

from tillroll.operators.anomaly import PRIOR_STRENGTH, learn_profiles, sale_anomaly_scores
from tillroll.operators.forecast import monthly_sales_forecast

SALES = "sale_id long, customer_id long, product_id long, amount decimal(18,2), sale_date date"


def _truth(t: int) -> float:
    return 10000 + 150 * t + 2000 * math.sin(2 * math.pi * (t % 12) / 12)


def _monthly_sales(spark, months: int, spike_at: int | None = None):
    # Made-up sales for the test: three sales per month summing to a known
    # trend-and-season total, with one percent of noise.
    rnd = random.Random(11)
    rows, sale_id = [], 0
    for t in range(months):
        total = _truth(t) * (3 if t == spike_at else 1) * (1 + rnd.gauss(0, 0.01))
        day = datetime.date(2021 + t // 12, t % 12 + 1, 5)
        for share in (0.5, 0.3, 0.2):
            sale_id += 1
            rows.append((sale_id, 1, 1, Decimal(f"{total * share:.2f}"), day))
    return spark.createDataFrame(rows, SALES)


def test_forecast_predicts_held_out_months(spark):
    result = monthly_sales_forecast(_monthly_sales(spark, 33), horizon=3).where("kind = 'forecast'")
    got = {r["month"]: r["forecast"] for r in result.collect()}
    assert sorted(got) == ["2023-10", "2023-11", "2023-12"]
    for t, month in zip(range(33, 36), sorted(got)):
        assert abs(got[month] - _truth(t)) / _truth(t) < 0.03


def test_forecast_flags_the_spike_without_its_season(spark):
    rows = monthly_sales_forecast(_monthly_sales(spark, 36, spike_at=20)).where("kind = 'history'").collect()
    z = {r["month"]: r["z_score"] for r in rows}
    flagged = {r["month"] for r in rows if r["flagged"]}
    assert len(rows) == 36
    assert "2022-09" in flagged
    assert max(z, key=lambda m: abs(z[m])) == "2022-09"
    assert "2021-09" not in flagged and "2023-09" not in flagged


def test_forecast_of_no_dated_sales_is_empty(spark):
    rows = [(1, 1, 1, Decimal("5.00"), None)]
    assert monthly_sales_forecast(spark.createDataFrame(rows, SALES)).count() == 0


def _priced_sales(spark):
    # Made-up sales for the test: 20 products with their own price level, a little noise,
    # and ten planted sales at thirty times the usual price.
    rnd = random.Random(3)
    rows, planted = [], set()
    start = datetime.date(2023, 1, 1)
    for i in range(3000):
        product = i % 20
        price = 10.0 * (product + 1) * math.exp(rnd.gauss(0, 0.1))
        if i % 300 == 7:
            price *= 30
            planted.add(i)
        rows.append((i, i % 97, product, Decimal(f"{price:.2f}"), start + datetime.timedelta(days=i % 365)))
    rows.append((9000, 5, 3, Decimal("-40.00"), start))
    rows.append((9001, 5, 3, None, None))
    rows.append((9002, 5, 3, Decimal("40.00"), start))
    rows.append((9003, 5, 3, Decimal("0.00"), start))
    return spark.createDataFrame(rows, SALES), planted


def test_planted_anomalies_rank_first(spark):
    sales, planted = _priced_sales(spark)
    scored = sale_anomaly_scores(sales)
    top = [r["sale_id"] for r in scored.orderBy(F.desc_nulls_last("score")).limit(len(planted)).collect()]
    assert len(set(top) & planted) >= 9
    assert scored.count() == sales.count()


def test_returns_are_scored_by_their_size(spark):
    sales, _ = _priced_sales(spark)
    scored = {r["sale_id"]: r for r in sale_anomaly_scores(sales).where("sale_id >= 9000").collect()}
    assert scored[9000]["score"] == scored[9002]["score"] and not scored[9000]["flagged"]
    assert scored[9003]["flagged"]
    assert scored[9001]["score"] is None


def test_product_profile_matches_brute_force(spark):
    sales, _ = _priced_sales(spark)
    rows = [r for r in sales.collect() if r["amount"] is not None and r["amount"] > 0]
    xs = [math.log(float(r["amount"])) for r in rows]
    mu_g = sum(xs) / len(xs)
    var_g = sum(x * x for x in xs) / len(xs) - mu_g * mu_g
    mine = [math.log(float(r["amount"])) for r in rows if r["product_id"] == 4]
    n = len(mine)
    mean = sum(mine) / n
    var = sum(x * x for x in mine) / n - mean * mean
    w = n / (n + PRIOR_STRENGTH)
    profile = learn_profiles(sales)["product"].where("product_id = 4").collect()[0]
    assert math.isclose(profile["product_mu"], w * mean + (1 - w) * mu_g, rel_tol=1e-9)
    assert math.isclose(profile["product_sd"], math.sqrt(w * var + (1 - w) * var_g), rel_tol=1e-6)
