"""Mixing sources to target weights by repeating and thinning documents.

Every source has a size in words and a target. The ratio of the two is its
repetition rate: each document is taken ``floor(rate)`` times, plus once more
with a probability equal to the fraction. That draw hashes the document id
with a seed, so reruns and retried tasks agree.

Only the sizes are summed per source, with map-side partial sums, so a source
that holds most rows is no bottleneck; no text moves between machines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.frames import count_words, packed, unpacked

WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
SEED = 17


def source_rates(
    documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS
) -> DataFrame:
    """Per source: ``source``, ``source_size``, ``target`` and ``rate``.

    Sources in code point order, a missing source last, get ``weights`` in
    turn and share the size of the whole corpus by weight. No target exceeds
    ``max_repeats`` times its source's size; what is left over goes to the
    other sources by weight. A source without words has target and rate 0.

    The final level is found in closed form: with the sources ordered by the
    level at which they reach their limit, those reached before the level of
    the rest are at their limit. This works on one row per source.
    """
    sizes = documents.groupBy("source").agg(F.sum(count_words(F.col("text"))).alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    everything = Window.partitionBy()
    reached = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    return (
        sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
        .withColumn("limit", F.col("source_size") * max_repeats)
        .withColumn("full_at", F.col("limit") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(everything))
        .withColumn("limits_before", F.sum("limit").over(reached) - F.col("limit"))
        .withColumn("weight_left", F.sum("weight").over(everything) - F.sum("weight").over(reached) + F.col("weight"))
        .withColumn("full", F.col("full_at") * F.col("weight_left") <= F.col("total") - F.col("limits_before"))
        .withColumn("taken_by_full", F.coalesce(F.sum(F.when(F.col("full"), F.col("limit"))).over(everything), F.lit(0)))
        .withColumn("open_weight", F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything))
        .withColumn(
            "target",
            F.when(F.col("full"), F.col("limit").cast("double")).otherwise(
                (F.col("total") - F.col("taken_by_full")) * F.col("weight") / F.col("open_weight")
            ),
        )
        .select(
            "source",
            "source_size",
            "target",
            F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0)).alias("rate"),
        )
    )


def copies(rate: Column, doc_id: Column, seed: int = SEED) -> Column:
    """How often a document is taken: the whole part of ``rate``, plus one by a seeded draw."""
    draw = F.pmod(F.xxhash64(F.lit(seed), doc_id.cast("string")), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return (F.floor(rate) + F.when(draw < rate - F.floor(rate), 1).otherwise(0)).cast("int")


def with_rates(rows: DataFrame, rates: DataFrame) -> DataFrame:
    """``rows`` with its source's figures; a missing source matches the missing source."""
    return rows.join(rates.withColumnRenamed("source", "of_source"), F.col("of_source").eqNullSafe(F.col("source")))


def mixing_plan(documents: DataFrame, seed: int = SEED, **options) -> DataFrame:
    """Per document: ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies``."""
    rows = documents.select("doc_id", "source", count_words(F.col("text")).alias("size"))
    return with_rates(rows, source_rates(documents, **options)).select(
        "doc_id", "source", "size", "source_size", "target", copies(F.col("rate"), F.col("doc_id"), seed).alias("copies")
    )


def mix_sources(documents: DataFrame, seed: int = SEED, **options) -> DataFrame:
    """The mixed corpus: the rows of ``documents``, each as often as it is taken.

    Rows that repeat a document id are drawn alike. A missing text has no
    words; it is taken like its source's other documents. An empty table
    gives an empty table.
    """
    rows = packed(documents, F.col("source"), F.col("doc_id"))
    taken = with_rates(rows, source_rates(documents, **options)).select(
        "row", F.explode(F.array_repeat(F.lit(0), copies(F.col("rate"), F.col("doc_id"), seed))).alias("copy")
    )
    return unpacked(taken, documents.columns)
