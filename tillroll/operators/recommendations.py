"""Products that each customer has not bought yet but most likely will.

A factor model is learned from who bought what and how often (alternating least
squares for implicit feedback). It gives every customer and product a short
vector, and the best new products are those whose vectors fit the customer's.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.baskets import WALK_IN
from tillroll.sinks.work import kept_table

FACTORS = 16
ROUNDS = 8
REGULARISATION = 0.1
# How much more one purchase counts than none.
CONFIDENCE = 10.0
TOP = 10
# The model is fitted in at least this many blocks of customers and of products, and in more once these are full.
BLOCKS = 10
PURCHASES_PER_BLOCK = 1_000_000


def purchase_counts(sales: DataFrame, walk_in: int = WALK_IN) -> DataFrame:
    """How many sales each customer has of each product. Returns and anonymous counter sales do not count."""
    bought = sales.where((F.col("customer_id") != walk_in) & F.col("product_id").isNotNull() & (F.coalesce("amount", F.lit(0)) >= 0))
    return bought.groupBy(F.col("customer_id").cast("int"), F.col("product_id").cast("int")).agg(F.count(F.lit(1)).cast("float").alias("times"))


def fit_preferences(purchases: DataFrame, factors: int = FACTORS) -> ALSModel:
    blocks = max(BLOCKS, -(-purchases.count() // PURCHASES_PER_BLOCK))
    return ALS(
        rank=factors,
        maxIter=ROUNDS,
        regParam=REGULARISATION,
        alpha=CONFIDENCE,
        implicitPrefs=True,
        seed=1,
        numUserBlocks=blocks,
        numItemBlocks=blocks,
        userCol="customer_id",
        itemCol="product_id",
        ratingCol="times",
    ).fit(purchases)


def new_products(model: ALSModel, purchases: DataFrame, top: int = TOP) -> DataFrame:
    """Per customer, up to ``top`` products without a purchase, with ``score`` and ``rank``.

    The model ranks all products, bought ones included. So it is asked for as
    many more as a customer may have bought, in classes of customers by that
    number: those who bought a lot do not make the lists of all others longer.
    """
    bought = purchases.groupBy("customer_id").agg(F.count(F.lit(1)).alias("products"))
    size_class = F.ceil(F.log2("products")).cast("int")
    classes = kept_table(bought.select("customer_id", size_class.alias("size_class")), "customer-classes")
    lists = [
        model.recommendForUserSubset(classes.where(F.col("size_class") == row["size_class"]), top + (1 << row["size_class"]))
        for row in classes.select("size_class").distinct().orderBy("size_class").collect()
    ]
    rows = reduce(DataFrame.unionAll, lists).select("customer_id", F.inline("recommendations"))
    fresh = rows.join(purchases, ["customer_id", "product_id"], "left_anti")
    best = Window.partitionBy("customer_id").orderBy(F.desc("rating"), "product_id")
    return fresh.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select(
        F.col("customer_id").cast("bigint").alias("customer_id"),
        "rank",
        F.col("product_id").cast("bigint").alias("product_id"),
        F.col("rating").cast("double").alias("score"),
    )


def product_recommendations(sales: DataFrame, top: int = TOP, walk_in: int = WALK_IN) -> DataFrame:
    """The ``top`` new products for every customer with a purchase; no rows without purchases."""
    purchases = kept_table(purchase_counts(sales, walk_in), "purchases")
    if purchases.isEmpty():
        return purchases.selectExpr("0L AS customer_id", "0 AS rank", "0L AS product_id", "0D AS score")
    return new_products(fit_preferences(purchases), purchases, top)
