"""Revenue summaries per customer and per product.

Each summary is one keyed aggregate with partial (map-side) aggregation, so
a hot key such as the walk-in customer or the best-selling product is
combined inside every task before the shuffle. Money stays exact: totals are
``decimal(38,2)`` and the average ticket is rounded half away from zero from
the exact total and count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import TOTAL_TYPE, rounded_mean
from tillroll.operators.enrich import ENRICH_SALES_SQL, customer_names, sales_by_customer
from tillroll.operators.records import LOAD_SALES_SQL


def revenue_facts(sales: DataFrame, keys: list[str]) -> DataFrame:
    """Per key: exact amount total, amount count and sale-id count (mergeable partials)."""
    return sales.groupBy(*keys).agg(
        F.sum("amount").alias("amount_total"),
        F.count("amount").alias("amount_count"),
        F.count("sale_id").alias("sale_count"),
    )


def finish_summary(facts: DataFrame, keys: list[str]) -> DataFrame:
    """Turn mergeable partials into total, count and rounded average ticket."""
    return facts.select(
        *keys,
        F.col("amount_total").cast(TOTAL_TYPE).alias("total_sales"),
        F.col("sale_count").cast("bigint").alias("sale_count"),
        rounded_mean(F.col("amount_total"), F.col("amount_count")).alias("avg_ticket"),
    )


def revenue_summary(sales: DataFrame, keys: list[str]) -> DataFrame:
    """Total, sale count and average ticket per key; NULL keys form one group."""
    return finish_summary(revenue_facts(sales, keys), keys)


def product_balance(sales: DataFrame) -> DataFrame:
    """Revenue balance per product, from sales not joined to customers."""
    return revenue_summary(sales, ["product_id"])


def customer_summary_from_facts(per_id: DataFrame, names: DataFrame) -> DataFrame:
    """Customer summary from per-id sales facts and per-(id, name) customer copies.

    Grouping the row-level join by (customer_id, name) gives, for a name
    carried by k customer rows, k times the id's totals and counts and the
    same mean. Unknown and NULL ids keep one group with a NULL name.
    """
    joined = per_id.join(names, on="customer_id", how="left")
    copies = F.coalesce(F.col("copies"), F.lit(1)).cast("decimal(20,0)")
    return joined.select(
        "customer_id",
        "name",
        (F.col("amount_total") * copies).cast(TOTAL_TYPE).alias("total_sales"),
        (F.col("sale_count") * F.coalesce(F.col("copies"), F.lit(1))).cast("bigint").alias("sale_count"),
        rounded_mean(F.col("amount_total"), F.col("amount_count")).alias("avg_ticket"),
    )


def customer_summary(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue per (customer_id, name) over sales left-joined to typed customers."""
    return customer_summary_from_facts(sales_by_customer(sales), customer_names(customers))


def summary_sql(source: str, keys: str) -> str:
    return f"""
SELECT {keys},
  CAST(sum(amount) AS DECIMAL(38, 2)) AS total_sales,
  count(sale_id) AS sale_count,
  CAST(CASE WHEN count(amount) > 0 THEN
    sign(sum(amount * 100)) * ((2 * abs(CAST(sum(amount * 100) AS HUGEINT)) + count(amount)) // (2 * count(amount)))
  END / 100 AS DECIMAL(18, 2)) AS avg_ticket
FROM ({source}) GROUP BY {keys}
"""


PRODUCT_BALANCE_SQL = summary_sql(LOAD_SALES_SQL, "product_id")
CUSTOMER_SUMMARY_SQL = summary_sql(ENRICH_SALES_SQL, "customer_id, name")
