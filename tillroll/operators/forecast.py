"""Monthly revenue forecast: learn the series, forecast ahead, flag months far from the fit.

The monthly totals come from one keyed aggregate over decoded sales, so the
series has one row per month present however large the sales table is. A
linear model (trend plus month-of-year seasonality, Spark ML) is fitted on
the business months: months whose sale count is at least ``min_share`` of
the median month, which keeps typo-year months from bending the trend. Every
month present is then scored against the fit with a robust z-score (the
residual over 1.4826 times the median absolute residual of the fitted
months), and the months after the last business month are forecast. The
fit is refitted without its worst flagged month, one month per round for a
few rounds, so one bad month cannot drag its season's coefficient along.

The series is computed once and checkpointed to the shared checkpoint
folder: it is tiny, and the fit and the scoring then never rescan sales.
"""

from __future__ import annotations

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import TOTAL_TYPE
from tillroll.operators.monthly import month_of

MIN_SEASONAL_MONTHS = 24
ROBUST_ROUNDS = 4
# Residual scale never drops below this share of the median month, so a
# near-perfect fit does not turn rounding noise into flags.
SCALE_FLOOR = 0.01


def monthly_series(sales: DataFrame) -> DataFrame:
    """Dated months present: ``month``, exact ``total_sales``, ``sale_rows`` and a month index ``t``."""
    monthly = (
        sales.where(F.col("sale_date").isNotNull())
        .groupBy(month_of("sale_date").alias("month"))
        .agg(F.sum("amount").cast(TOTAL_TYPE).alias("total_sales"), F.count(F.lit(1)).alias("sale_rows"))
    )
    first_day = F.to_date(F.concat(F.col("month"), F.lit("-01")))
    return monthly.select(
        "month",
        "total_sales",
        "sale_rows",
        (F.year(first_day) * 12 + F.month(first_day) - 1).alias("t"),
        F.month(first_day).alias("month_of_year"),
    )


def _features(df: DataFrame, seasonal: bool, t0: int) -> DataFrame:
    df = df.withColumn("trend", (F.col("t") - F.lit(t0)).cast("double"))
    if not seasonal:
        return VectorAssembler(inputCols=["trend"], outputCol="features").transform(df)
    encoded = OneHotEncoder(inputCols=["month_of_year"], outputCols=["season"], dropLast=True).fit(
        df.sparkSession.range(1, 13).select(F.col("id").cast("int").alias("month_of_year"))
    )
    return VectorAssembler(inputCols=["trend", "season"], outputCol="features").transform(encoded.transform(df))


def monthly_sales_forecast(
    sales: DataFrame,
    horizon: int = 3,
    z_threshold: float = 3.0,
    min_share: float = 0.05,
) -> DataFrame:
    """History scored against the learned model, plus ``horizon`` forecast months.

    Columns: ``month, kind ('history' or 'forecast'), total_sales, forecast,
    residual, z_score, flagged, in_model``. Forecast rows have NULL totals.
    """
    series = monthly_series(sales).checkpoint()
    everything = Window.partitionBy()
    typical = F.percentile_approx("sale_rows", 0.5).over(everything)
    series = series.withColumn("in_model", F.col("sale_rows") >= F.lit(min_share) * typical)
    core = series.where("in_model")
    stats = core.agg(F.count(F.lit(1)).alias("n"), F.min("t").alias("t0"), F.max("t").alias("t1")).first()
    if not stats.n:
        return series.select(
            "month",
            F.lit("history").alias("kind"),
            "total_sales",
            *[F.lit(None).cast("double").alias(c) for c in ("forecast", "residual", "z_score")],
            F.lit(False).alias("flagged"),
            "in_model",
        )
    seasonal = stats.n >= MIN_SEASONAL_MONTHS
    training = _features(core.select("*", F.col("total_sales").cast("double").alias("label")), seasonal, stats.t0)
    scoring = _features(series, seasonal, stats.t0)
    floor = SCALE_FLOOR * float(core.agg(F.percentile_approx(F.abs(F.col("total_sales").cast("double")), 0.5)).first()[0] or 0)
    outliers: list[str] = []
    for _ in range(ROBUST_ROUNDS + 1):
        weighted = training.withColumn("weight", F.when(F.col("month").isin(outliers), 0.0).otherwise(1.0))
        model = LinearRegression(
            featuresCol="features", labelCol="label", weightCol="weight", regParam=0.0, standardization=False
        ).fit(weighted)
        scored = model.transform(scoring).withColumn(
            "residual", F.col("total_sales").cast("double") - F.col("prediction")
        )
        fitted = scored.where(F.col("in_model") & ~F.col("month").isin(outliers))
        spread = fitted.agg(F.percentile_approx(F.abs("residual"), 0.5).alias("mad")).first().mad or 0.0
        scale = max(1.4826 * spread, floor)
        z = F.col("residual") / F.lit(scale) if scale > 0 else F.lit(None).cast("double")
        worst = fitted.where(F.abs(z) > F.lit(z_threshold)).orderBy(F.desc(F.abs(z))).select("month").first()
        if worst is None or len(outliers) == ROBUST_ROUNDS:
            break
        outliers.append(worst.month)

    future = (
        core.agg(F.max("t").alias("t1"))
        .select(F.explode(F.sequence(F.col("t1") + 1, F.col("t1") + horizon)).alias("t"))
        .select(
            "t",
            F.date_format(F.make_date((F.col("t") / 12).cast("int"), (F.col("t") % 12 + 1).cast("int"), F.lit(1)), "yyyy-MM").alias(
                "month"
            ),
            (F.col("t") % 12 + 1).cast("int").alias("month_of_year"),
        )
    )
    history = scored.select(
        "month",
        F.lit("history").alias("kind"),
        "total_sales",
        F.col("prediction").alias("forecast"),
        "residual",
        z.alias("z_score"),
        F.coalesce(F.abs(z) > F.lit(z_threshold), F.lit(False)).alias("flagged"),
        "in_model",
    )
    ahead = model.transform(_features(future, seasonal, stats.t0)).select(
        "month",
        F.lit("forecast").alias("kind"),
        F.lit(None).cast(TOTAL_TYPE).alias("total_sales"),
        F.col("prediction").alias("forecast"),
        F.lit(None).cast("double").alias("residual"),
        F.lit(None).cast("double").alias("z_score"),
        F.lit(False).alias("flagged"),
        F.lit(False).alias("in_model"),
    )
    return history.unionByName(ahead)
