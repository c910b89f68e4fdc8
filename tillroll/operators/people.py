"""People who are registered under several customer ids.

Two ids match when they share a birth date and their names differ in a few
characters at most; case, accents and extra blanks do not count. Whoever is
connected by such matches, however long the chain, is one person.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillroll.operators.customers import single_blanks
from tillroll.operators.links import connected
from tillroll.sinks.work import kept_table

MAX_EDITS = 1


@F.pandas_udf(StringType())
def without_accents(text: pd.Series) -> pd.Series:
    """Text in lower case and decomposed form (NFD) without marks, for which Spark has no function."""

    def plain(value: str) -> str:
        return "".join(c for c in unicodedata.normalize("NFD", value.lower()) if unicodedata.category(c) != "Mn")

    return text.map(plain, na_action="ignore")


def shortened(name: Column, max_edits: int) -> Column:
    """The name and all that is left of it without up to ``max_edits`` of its characters.

    Names within that many edits of each other always have one of these in common.
    """

    def without_one(text: Column) -> Column:
        cut = F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.concat(F.substr(text, F.lit(1), i - 1), F.substr(text, i + 1)))
        return F.concat(F.array(text), cut)

    found = F.array(name)
    for _ in range(max_edits):
        found = F.array_distinct(F.flatten(F.transform(found, without_one)))
    return found


def similar_names(people: DataFrame, max_edits: int) -> DataFrame:
    """Pairs (``name``, ``other``) of different names with the same birth date, at most ``max_edits`` edits apart."""
    keyed = people.select("birth_date", "name", F.explode(shortened(F.col("name"), max_edits)).alias("part"))
    keyed = keyed.select("birth_date", "name", F.xxhash64("part").alias("part"))
    others = keyed.withColumnRenamed("name", "other")
    near = (F.col("name") < F.col("other")) & (F.levenshtein("name", "other") <= max_edits)
    return keyed.join(others, ["birth_date", "part"]).where(near).select("birth_date", "name", "other").distinct()


def customer_identities(customers: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """Per customer id of typed customer rows: the lowest id of the same person, and how many ids that person has.

    An id without a name or a birth date is a person of its own. Row order and
    repeated rows do not matter.
    """
    known = customers.where(F.col("customer_id").isNotNull())
    names = known.select("customer_id", single_blanks(without_accents(F.col("name"))).alias("name"), "birth_date")
    names = kept_table(names.distinct(), "customer-names")
    complete = names.where("name IS NOT NULL AND birth_date IS NOT NULL")

    # Ids are linked to what they are registered as, so a name with very many ids takes one link for each.
    id_node = F.xxhash64(F.lit("id"), "customer_id")
    pairs = similar_names(complete.select("birth_date", "name").distinct(), max_edits)
    links = complete.select(id_node.alias("a"), F.xxhash64("name", "birth_date").alias("b")).union(
        pairs.select(F.xxhash64("name", "birth_date"), F.xxhash64("other", "birth_date"))
    )
    roots = connected(links)
    ids = names.select("customer_id").distinct().withColumn("id_node", id_node)
    placed = ids.join(roots, F.col("node") == F.col("id_node"), "left").select("customer_id", F.coalesce("root", "id_node").alias("person"))
    people = placed.groupBy("person").agg(F.min("customer_id").alias("person_id"), F.count(F.lit(1)).alias("id_count"))
    return placed.join(people, "person").select("customer_id", "person_id", "id_count")
