"""Exact money arithmetic: averages round half away from zero from the exact sum and count."""

from decimal import Decimal

from pyspark.sql import functions as F

from tillroll.functions.money import exact_total, rounded_mean

D = Decimal


def _mean(spark, amounts):
    df = spark.createDataFrame([(None if a is None else D(a),) for a in amounts], "amount decimal(18,2)")
    row = df.agg(exact_total(F.col("amount")).alias("t"), F.count("amount").alias("n")).select(
        "t", rounded_mean(F.col("t"), F.col("n")).alias("m")
    ).collect()[0]
    return row["t"], row["m"]


def test_ties_round_away_from_zero_on_both_signs(spark):
    assert _mean(spark, ["0.01", "0.00"])[1] == D("0.01")
    assert _mean(spark, ["-0.01", "0.00"])[1] == D("-0.01")
    assert _mean(spark, ["123.99", "-50.00", "100.00", "123.99"])[1] == D("74.50")


def test_non_ties_round_to_nearest(spark):
    assert _mean(spark, ["0.01", "0.00", "0.00"])[1] == D("0.00")
    assert _mean(spark, ["0.02", "0.00", "0.00"])[1] == D("0.01")
    assert _mean(spark, ["-0.02", "0.00", "0.00"])[1] == D("-0.01")


def test_nulls_are_skipped_and_all_null_is_null(spark):
    assert _mean(spark, ["10.00", None, "20.00"]) == (D("30.00"), D("15.00"))
    assert _mean(spark, [None, None]) == (None, None)


def test_large_group_tie_is_exact(spark):
    # A large group whose mean sits just above a half cent.
    n = 20001
    base = spark.range(n).select(F.when(F.col("id") % 2 == 0, F.lit(D("1.01"))).otherwise(F.lit(D("1.00"))).cast("decimal(18,2)").alias("amount"))
    row = base.agg(exact_total(F.col("amount")).alias("t"), F.count("amount").alias("n")).select(
        "t", rounded_mean(F.col("t"), F.col("n")).alias("m")
    ).collect()[0]
    # 10001 values of 1.01 and 10000 of 1.00: the mean is 1.0050002..., above the tie.
    assert row["t"] == D("20101.01") and row["m"] == D("1.01")


def test_split_sums_recombine_exactly(spark):
    from tillroll.functions.money import joined_total, split_units

    # Made-up cent amounts for the test: signs, zero, the field's extremes and a NULL.
    cents = [-1, 0, 1, 1048575, 1048576, -99999999, 99999999, 123456789012, None]
    df = spark.createDataFrame([(c,) for c in cents], "units bigint")
    hi, lo = split_units(df["units"])
    parts = df.select(hi.alias("hi"), lo.alias("lo"), "units").collect()
    for row in parts:
        if row["units"] is not None:
            assert row["hi"] * (1 << 20) + row["lo"] == row["units"] and 0 <= row["lo"] < (1 << 20)
    total = df.agg(F.sum(hi).alias("h"), F.sum(lo).alias("l")).select(joined_total(F.col("h"), F.col("l")).alias("t"))
    expected = Decimal(sum(c for c in cents if c is not None)).scaleb(-2)
    assert total.collect()[0]["t"] == expected
    nothing = spark.createDataFrame([(None,)], "units bigint")
    h2, l2 = split_units(nothing["units"])
    assert nothing.agg(F.sum(h2).alias("h"), F.sum(l2).alias("l")).select(joined_total(F.col("h"), F.col("l"))).first()[0] is None
