"""Values at given ranks, exactly, without sorting all rows in one place.

Equal values are counted first, map-side, so repeats cost nothing. The counts
are stored in ranges of ascending values. The sizes of the ranges, one row for
each, tell which range holds a rank, and only that range is searched.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.sinks.work import kept_table


def values_at_ranks(rows: DataFrame, column: str, ranks: Callable[[int], list[int]]) -> tuple[int, list]:
    """The number of rows, and the value of ``column`` at each 1-based rank in ascending order, NULLs first.

    ``ranks`` gives the wanted ranks for that number; none are looked up in an
    empty table.
    """
    counts = rows.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("times"))
    ascending = F.col("value").asc_nulls_first()
    ranges = kept_table(counts.repartitionByRange(ascending).withColumn("range", F.spark_partition_id()), "value-counts")
    sizes = ranges.groupBy("range").agg(F.sum("times").alias("size")).orderBy("range").collect()
    n = sum(row["size"] for row in sizes)
    if not n:
        return 0, []
    ends = list(accumulate(row["size"] for row in sizes))
    wanted = {rank: next(i for i, end in enumerate(ends) if end >= rank) for rank in set(ranks(n))}

    upto = F.sum("times").over(Window.partitionBy("range").orderBy(ascending))
    searched = ranges.where(F.col("range").isin([sizes[i]["range"] for i in set(wanted.values())])).withColumn("upto", upto)
    asked = F.lit(False)
    for rank, i in wanted.items():
        within = rank - (ends[i] - sizes[i]["size"])
        asked |= (F.col("range") == sizes[i]["range"]) & (F.col("upto") >= within) & (F.col("upto") - F.col("times") < within)
    before = {row["range"]: end - row["size"] for row, end in zip(sizes, ends, strict=True)}
    found = [(before[row["range"]] + row["upto"], row["times"], row["value"]) for row in searched.where(asked).collect()]
    return n, [next(value for end, times, value in found if end - times < rank <= end) for rank in ranks(n)]


def sums_from_the_top(rows: DataFrame, column: str) -> DataFrame:
    """Per distinct ``value`` of ``column``: the sum over all rows with higher values (``above``), and with its own (``upto``)."""
    held = rows.groupBy(F.col(column).alias("value")).agg(F.sum(column).alias("held"))
    descending = F.col("value").desc()
    ranges = kept_table(held.repartitionByRange(descending).withColumn("range", F.spark_partition_id()), "value-sums")
    # One row for each range, so these sums meet in one task whatever the number of values.
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy("range").agg(F.sum("held").alias("in_range")).select("range", F.coalesce(F.sum("in_range").over(earlier), F.lit(0)).alias("start"))
    within = F.sum("held").over(Window.partitionBy("range").orderBy(descending))
    return ranges.join(starts, "range").withColumn("upto", F.col("start") + within).select("value", (F.col("upto") - F.col("held")).alias("above"), "upto")
