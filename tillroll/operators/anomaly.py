"""Sale anomaly scores from a learned model of amounts by product, customer and weekday.

The model is a set of Gaussian profiles of the log amount: one for all sales,
and one per product, per customer and per weekday of the sale date. Each
profile is learned with keyed aggregates (count, sum, sum of squares, all
combined map-side) and shrunk towards the global profile in proportion to
how few sales it rests on, so a product seen twice does not produce extreme
scores. A sale's score is the root mean square of its three z-scores: a
price unusual for its product, for its customer and for its weekday all
raise it.

The model is learned from purchases. A return is judged by its size, like a
purchase of that amount, and a sale of nothing like the smallest amount there
is. Only sales without a readable amount get no score.

Profile tables are bounded by the id fields (products, customers) or by
seven weekdays, and Spark broadcasts them where their size allows it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PRIOR_STRENGTH = 20.0
DEFAULT_THRESHOLD = 3.5
SMALLEST_AMOUNT = 0.01
DIMENSIONS = {"product": "product_id", "customer": "customer_id", "weekday": "weekday"}


def _log_amount(sales: DataFrame) -> DataFrame:
    size = F.greatest(F.abs(F.col("amount").cast("double")), F.lit(SMALLEST_AMOUNT))
    x = F.when(F.col("amount").isNotNull(), F.log(size))
    return sales.withColumn("x", x).withColumn("weekday", F.dayofweek("sale_date"))


def learn_profiles(sales: DataFrame, prior: float = PRIOR_STRENGTH) -> dict[str, DataFrame]:
    """The learned model: the global profile and shrunk per-key profiles of the log amount.

    All profiles come from one pass: each sale contributes to the global
    profile and to its product, customer and weekday profiles in a single
    keyed aggregate, which is checkpointed (it is small) so scoring never
    recomputes it.
    """
    data = _log_amount(sales.where("amount > 0"))
    entries = [F.struct(F.lit("global").alias("dim"), F.lit(None).cast("bigint").alias("key"))]
    entries += [F.struct(F.lit(name).alias("dim"), F.col(key).cast("bigint").alias("key")) for name, key in DIMENSIONS.items()]
    moments = (
        data.select(F.explode(F.array(*entries)).alias("e"), "x")
        .groupBy("e.dim", "e.key")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("x").alias("sx"), F.sum(F.col("x") * F.col("x")).alias("sxx"))
        .checkpoint()
    )
    mean = F.col("sx") / F.col("n")
    var = F.greatest(F.col("sxx") / F.col("n") - mean * mean, F.lit(0.0))
    overall = moments.where(F.col("dim") == "global").select(
        mean.alias("mu_g"), F.sqrt(F.greatest(var, F.lit(1e-12))).alias("sd_g")
    )
    g = overall.first()
    profiles = {"global": overall}
    if g is None:
        g_mu, g_var = 0.0, 1.0
    else:
        g_mu, g_var = g.mu_g, g.sd_g * g.sd_g
    weight = F.col("n") / (F.col("n") + F.lit(prior))
    for name, key in DIMENSIONS.items():
        profiles[name] = moments.where((F.col("dim") == name) & F.col("key").isNotNull()).select(
            F.col("key").alias(key),
            F.col("n").alias(f"{name}_n"),
            (weight * mean + (1 - weight) * F.lit(g_mu)).alias(f"{name}_mu"),
            F.sqrt(weight * var + (1 - weight) * F.lit(g_var)).alias(f"{name}_sd"),
        )
    return profiles


def _z(name: str, mu_g: float, sd_g: float) -> Column:
    mu = F.coalesce(F.col(f"{name}_mu"), F.lit(mu_g))
    sd = F.greatest(F.coalesce(F.col(f"{name}_sd"), F.lit(sd_g)), F.lit(1e-9))
    return (F.col("x") - mu) / sd


def score_sales(sales: DataFrame, profiles: dict[str, DataFrame], threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Every decoded sale with its z-scores, combined ``score`` and ``flagged``."""
    g = profiles["global"].first()
    mu_g, sd_g = (g.mu_g, g.sd_g) if g is not None else (0.0, 1.0)
    data = _log_amount(sales)
    for name, key in DIMENSIONS.items():
        data = data.join(profiles[name], key, "left")
    zs = {name: _z(name, mu_g, sd_g) for name in DIMENSIONS}
    score = F.sqrt((zs["product"] ** 2 + zs["customer"] ** 2 + zs["weekday"] ** 2) / F.lit(3.0))
    return data.select(
        *[F.col(c) for c in sales.columns],
        zs["product"].alias("product_z"),
        zs["customer"].alias("customer_z"),
        zs["weekday"].alias("weekday_z"),
        score.alias("score"),
        F.coalesce(score > F.lit(threshold), F.lit(False)).alias("flagged"),
    )


def sale_anomaly_scores(sales: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Learn the profiles from ``sales`` and score every sale."""
    return score_sales(sales, learn_profiles(sales), threshold)
