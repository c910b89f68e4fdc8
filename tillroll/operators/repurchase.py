"""How likely each customer is to buy again soon, learned from past purchases.

Customers are told apart by how often they came lately and how long they have
been away. How many customers in the same position came back within the
horizon, at several moments of the past, is the estimate for today. Positions
that were rare lean on what is known of less exact ones.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.loyalty import dated_purchases
from tillroll.sinks.work import kept_table

HORIZON = 90
# How many past moments are learned from, a horizon apart, and over how many horizons visits are counted.
MOMENTS = 4
LATELY = 4
# A position's own record counts as much as what it leans on when it was seen this often.
WEIGHT = 10


def latest_sale(sales: DataFrame, until: datetime.date | None) -> datetime.date | None:
    """The last date with a sale, mistyped dates after ``until`` aside."""
    return sales.where(F.col("sale_date") <= F.lit(until).cast("date")).agg(F.max("sale_date")).first()[0]


def positions(visits: DataFrame, as_of: datetime.date | None, horizon: int) -> DataFrame:
    """Every customer at ``as_of`` (``moment`` 0) and a number of horizons earlier, and whether a visit followed (``back``)."""
    day = F.col("sale_date")

    def at(moment: int) -> Column:
        now = F.date_sub(F.lit(as_of).cast("date"), moment * horizon)
        lately = (day <= now) & (day > F.date_sub(now, LATELY * horizon))
        return F.struct(
            F.lit(moment).alias("moment"),
            F.datediff(now, F.max(F.when(day <= now, day))).alias("away"),
            F.count_if(lately).alias("visits"),
            F.count_if((day > now) & (day <= F.date_add(now, horizon))).alias("later"),
        )

    states = visits.groupBy("customer_id").agg(F.array(*[at(moment) for moment in range(MOMENTS + 1)]).alias("states"))
    return states.select("customer_id", F.inline("states")).where("away IS NOT NULL").select(
        "customer_id",
        "moment",
        F.floor(2 * F.log2(F.col("visits") + F.lit(1.0))).alias("activity"),
        F.floor(F.log2(F.col("away") + F.lit(1.0))).alias("absence"),
        (F.col("later") > 0).cast("int").alias("back"),
    )


def customer_repurchase(sales: DataFrame, as_of: datetime.date | None, horizon: int = HORIZON) -> DataFrame:
    """Per customer with a purchase up to ``as_of``: the ``probability`` of another within ``horizon`` days after it.

    Later sales have no influence. Without any past to learn from, it is one half.
    """
    visits = dated_purchases(sales, as_of).select("customer_id", "sale_date").distinct()
    found = kept_table(positions(visits, as_of, horizon), "customer-positions")
    past = found.where("moment > 0")
    average = past.agg(F.avg("back")).first()[0]
    average = F.lit(0.5 if average is None else average)

    def record(*position: str) -> DataFrame:
        name = position[-1]
        return past.groupBy(*position).agg(F.sum("back").alias(f"{name}_back"), F.count(F.lit(1)).alias(f"{name}_seen"))

    def leaning(name: str, on: Column) -> Column:
        back, seen = (F.coalesce(f"{name}_{part}", F.lit(0)) for part in ("back", "seen"))
        return (back + WEIGHT * on) / (seen + WEIGHT)

    today = found.where("moment = 0").join(record("activity"), "activity", "left").join(record("activity", "absence"), ["activity", "absence"], "left")
    return today.select("customer_id", leaning("absence", leaning("activity", average)).alias("probability"))
