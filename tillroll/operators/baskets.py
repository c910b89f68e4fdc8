"""Products that customers buy together, for cross-selling.

A basket is what one customer bought in one store's file on one day. Baskets
with very many products are paired in parts, which different tasks take on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.consolidation import CONSOLIDATED_SALES_SQL
from tillroll.sinks.work import kept_table

# The customer id of all anonymous counter sales.
WALK_IN = 99999
# Products of one basket that a task pairs with the others at a time.
PART = 500


def find_baskets(sales: DataFrame, walk_in: int = WALK_IN) -> DataFrame:
    """One row per basket: ``products``, its distinct product ids in ascending order.

    Product ids have few digits, which bounds the size of a basket. Counter
    sales belong to no common visit and are left out.
    """
    visits = sales.where((F.col("customer_id") != walk_in) & F.col("product_id").isNotNull() & F.col("sale_date").isNotNull())
    items = visits.select("file_id", "customer_id", "sale_date", "product_id").distinct()
    return items.groupBy("file_id", "customer_id", "sale_date").agg(F.sort_array(F.collect_list("product_id")).alias("products"))


def pair_counts(baskets: DataFrame) -> DataFrame:
    """Per two products (``product_a`` < ``product_b``) of a common basket: ``baskets_both``."""
    size = F.size("products")
    parts = baskets.where(size > 1).select("products", F.explode(F.sequence(F.lit(0), size - 2, F.lit(PART))).alias("begin"))
    own = F.slice("products", F.col("begin") + 1, PART)
    firsts = parts.hint("rebalance").select("products", "begin", F.posexplode(own).alias("place", "product_a"))
    later = F.slice("products", F.col("begin") + F.col("place") + 2, size)
    return firsts.select("product_a", F.explode(later).alias("product_b")).groupBy("product_a", "product_b").agg(
        F.count(F.lit(1)).alias("baskets_both")
    )


def product_affinity(sales: DataFrame, walk_in: int = WALK_IN) -> DataFrame:
    """All pairs of products that share a basket, how many baskets hold both and either, and the ``lift``.

    The lift says how much more often the two are bought together than they
    would be if customers chose them independently.
    """
    baskets = kept_table(find_baskets(sales, walk_in), "baskets")
    held = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count(F.lit(1)).alias("baskets"))

    def alone(name: str) -> DataFrame:
        return held.select(F.col("product").alias(f"product_{name}"), F.col("baskets").alias(f"baskets_{name}"))

    lift = F.col("baskets_both").cast("double") * baskets.count() / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    return (
        pair_counts(baskets)
        .join(alone("a"), "product_a")
        .join(alone("b"), "product_b")
        .select("product_a", "product_b", "baskets_both", "baskets_a", "baskets_b", lift.alias("lift"))
    )


PRODUCT_AFFINITY_SQL = f"""
WITH items AS (
  SELECT DISTINCT file_id, customer_id, sale_date, product_id FROM ({CONSOLIDATED_SALES_SQL})
  WHERE customer_id <> 99999 AND product_id IS NOT NULL AND sale_date IS NOT NULL),
n AS (SELECT count(*) AS n FROM (SELECT DISTINCT file_id, customer_id, sale_date FROM items)),
held AS (SELECT product_id, count(*) AS baskets FROM items GROUP BY product_id),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets_both
  FROM items a JOIN items b USING (file_id, customer_id, sale_date) WHERE a.product_id < b.product_id GROUP BY ALL)
SELECT product_a, product_b, baskets_both, a.baskets AS baskets_a, b.baskets AS baskets_b,
  CAST(baskets_both AS DOUBLE) * n / (a.baskets * b.baskets) AS lift
FROM pairs JOIN held a ON a.product_id = product_a JOIN held b ON b.product_id = product_b, n
"""
