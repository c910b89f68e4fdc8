"""Revenue by the customer's age at the time of each sale.

Each enriched sale (the left join, fan-out included) gets the customer's age
in whole years on the sale date: the difference of the years, minus one
when the birthday had not yet come that year (someone born on 29 February
turns a year older on 1 March in other years). Ages fall into fixed bands;
a missing birth or sale date, or a birth after the sale, is ``unknown``.
The grouping has eight keys, so it is a map-side combined aggregate with a
tiny shuffle; the join broadcasts the customer side after a size check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import TOTAL_TYPE, rounded_mean
from tillroll.operators.enrich import ENRICH_SALES_SQL, enrich_sales

# Age bands in whole years: (label, lowest age, highest age).
AGE_BANDS = (
    ("under_18", 0, 17),
    ("18_24", 18, 24),
    ("25_34", 25, 34),
    ("35_44", 35, 44),
    ("45_54", 45, 54),
    ("55_64", 55, 64),
    ("65_plus", 65, None),
)


def age_on(day: Column, birth: Column) -> Column:
    """Whole years between ``birth`` and ``day``; NULL when either is NULL."""
    before_birthday = (F.month(day) < F.month(birth)) | (
        (F.month(day) == F.month(birth)) & (F.dayofmonth(day) < F.dayofmonth(birth))
    )
    return F.year(day) - F.year(birth) - F.when(before_birthday, F.lit(1)).otherwise(F.lit(0))


def age_band(age: Column) -> Column:
    band = F.lit("unknown")
    for label, low, high in reversed(AGE_BANDS):
        cond = age >= low if high is None else age.between(low, high)
        band = F.when(cond, F.lit(label)).otherwise(band)
    return F.when(age.isNull() | (age < 0), F.lit("unknown")).otherwise(band)


def customer_age_bands(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Per age band: joined sale rows, distinct customers, exact revenue and average ticket."""
    enriched = enrich_sales(sales, customers)
    banded = enriched.select(
        age_band(age_on(F.col("sale_date"), F.col("birth_date"))).alias("age_band"),
        "customer_id",
        "sale_id",
        "amount",
    )
    grouped = banded.groupBy("age_band").agg(
        F.count(F.lit(1)).alias("sale_rows"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("amount").alias("amount_total"),
        F.count("amount").alias("amount_count"),
    )
    return grouped.select(
        "age_band",
        "sale_rows",
        "customers",
        F.col("amount_total").cast(TOTAL_TYPE).alias("total_sales"),
        rounded_mean(F.col("amount_total"), F.col("amount_count")).alias("avg_ticket"),
    )


def _band_sql() -> str:
    cases = []
    for label, low, high in AGE_BANDS:
        cond = f"age >= {low}" if high is None else f"age BETWEEN {low} AND {high}"
        cases.append(f"WHEN {cond} THEN '{label}'")
    return "CASE WHEN age IS NULL OR age < 0 THEN 'unknown' " + " ".join(cases) + " ELSE 'unknown' END"


CUSTOMER_AGE_BANDS_SQL = f"""
WITH e AS (
  SELECT *, year(sale_date) - year(birth_date)
    - CASE WHEN month(sale_date) < month(birth_date)
             OR (month(sale_date) = month(birth_date) AND day(sale_date) < day(birth_date)) THEN 1 ELSE 0 END AS age
  FROM ({ENRICH_SALES_SQL})),
b AS (SELECT {_band_sql()} AS age_band, customer_id, amount FROM e)
SELECT age_band, count(*) AS sale_rows, count(DISTINCT customer_id) AS customers,
  CAST(sum(amount) AS DECIMAL(38, 2)) AS total_sales,
  CAST(CASE WHEN count(amount) > 0 THEN
    sign(sum(amount * 100)) * ((2 * abs(CAST(sum(amount * 100) AS HUGEINT)) + count(amount)) // (2 * count(amount)))
  END / 100 AS DECIMAL(18, 2)) AS avg_ticket
FROM b GROUP BY age_band
"""
