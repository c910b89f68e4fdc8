"""Url filters: explicit rules first, then trust that spreads between hosts.

Hosts refer to each other through links and host names on their pages. Trust
starts at hosts whose urls the rules allow and follows these references; it
is personalised PageRank. Distrust starts at hosts whose urls the rules block
and runs backwards, to the hosts that refer to them. Urls without a rule get
the verdict of their host: blocked where distrust outweighs trust.

Pages are reduced to counted references between hosts before anything is
shuffled, so a host with a third of all pages costs no more than another.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.frames import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
HOST_NAME = r"(?i)(?<![a-z0-9.@-])((?:[a-z0-9-]++\.)+[a-z]{2,})(?![a-z0-9-])"

DAMPING = 0.85
# Scores are final when a step changes them by less than this in total; the seeds' scores add up to 1.
TOLERANCE = 1e-6
BLOCK_SHARE = 0.5


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty without ``://`` or without a url."""
    shape = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(text, shape, 1), UPPER, LOWER), F.regexp_extract(text, shape, 2)


def match_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``page_id``, ``host`` and ``path`` with the longest fitting ``rule`` and its ``ruled`` verdict.

    ``rules`` has ``verdict``, ``host`` and ``path``. A rule fits its host and
    all subdomains where the url's path starts with its own. Rules are looked
    up once per distinct host, by the endings of its name.
    """
    host, path = url_parts(F.col("url"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path"))
    labels = F.split("host", r"\.")
    endings = rows.select("host").distinct().select(
        "host",
        F.explode(
            F.transform(
                F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
            )
        ).alias("ending"),
    )
    by_length = F.struct(
        F.length(F.concat(rules["host"], rules["path"])).alias("length"),
        F.length(rules["host"]).alias("host_length"),
        F.concat(rules["host"], rules["path"]).alias("rule"),
        rules["path"].alias("path"),
        rules["verdict"].alias("verdict"),
    )
    by_host = (
        endings.join(rules, rules["host"] == endings["ending"])
        .groupBy(endings["host"].alias("rule_host"))
        .agg(F.sort_array(F.collect_set(by_length), asc=False).alias("rules"))
    )
    best = F.get(F.filter("rules", lambda rule: F.startswith(F.col("path"), rule["path"])), F.lit(0))
    return (
        rows.join(by_host, F.col("rule_host") == F.col("host"), "left")
        .withColumn("best", best)
        .select("page_id", "host", "path", F.col("best.rule").alias("rule"), F.col("best.verdict").alias("ruled"))
    )


def host_references(pages: DataFrame) -> DataFrame:
    """How many times the pages of host ``source`` name or link to another known host ``target``."""
    host, _ = url_parts(F.col("url"))
    named = pages.select(host.alias("source"), F.explode(F.regexp_extract_all("html", F.lit(HOST_NAME), F.lit(1))).alias("name"))
    counted = named.groupBy("source", F.translate("name", UPPER, LOWER).alias("target")).agg(F.count(F.lit(1)).alias("times"))
    hosts = pages.select(host.alias("target")).distinct()
    return counted.where("source != '' AND source != target").join(hosts, "target", "left_semi").select("source", "target", "times")


def shares(values: DataFrame, key: str, name: str) -> DataFrame:
    """``name`` divided by its sum over rows with the same ``key``."""
    totals = values.groupBy(F.col(key).alias("of_key")).agg(F.sum(name).alias("total"))
    return values.join(totals, F.col("of_key") == F.col(key)).withColumn(name, F.col(name) / F.col("total")).drop("of_key", "total")


def spread_trust(
    references: DataFrame, seeds: DataFrame, damping: float = DAMPING, steps: int | None = None, tolerance: float = TOLERANCE
) -> DataFrame:
    """Per ``kind`` and ``host``: the ``score`` that reaches it from ``seeds`` (``kind``, ``host``, ``score``).

    Kind ``trust`` follows references, ``distrust`` runs against them. Each
    step passes on ``damping`` of every score, in proportion to the number of
    references, and renews the seeds with the rest; a host without references
    passes nothing on. Steps are repeated until one changes the scores of both
    kinds by less than ``tolerance`` in total, or for ``steps`` steps if given.
    What is left to come shrinks by ``damping`` each time, so this ends.
    """
    forward = references.select(
        F.lit("trust").alias("of"), F.col("source").alias("from"), F.col("target").alias("to"), F.col("times").cast("double").alias("flow")
    )
    backward = references.select(
        F.lit("distrust").alias("of"), F.col("target").alias("from"), F.col("source").alias("to"), F.col("times").cast("double").alias("flow")
    )
    flows = stored(
        shares(forward.unionByName(backward).withColumn("start", F.struct("of", "from")), "start", "flow").drop("start"), "host-flows"
    )
    seeds = stored(shares(seeds.withColumn("score", F.col("score").cast("double")), "kind", "score"), "host-seeds")
    scores = seeds
    for _ in count() if steps is None else range(steps):
        passed = scores.join(flows, (F.col("of") == F.col("kind")) & (F.col("from") == F.col("host"))).select(
            "kind", F.col("to").alias("host"), (F.col("score") * F.col("flow") * damping).alias("score")
        )
        renewed = seeds.withColumn("score", F.col("score") * (1 - damping))
        earlier = scores.select("kind", "host", F.lit(0.0).alias("score"), F.col("score").alias("earlier"))
        summed = renewed.unionByName(passed).withColumn("earlier", F.lit(0.0)).unionByName(earlier).groupBy("kind", "host")
        changed = stored(summed.agg(F.sum("score").alias("score"), F.sum("earlier").alias("earlier")), "host-trust")
        scores = changed.select("kind", "host", "score")
        if steps is None and (changed.agg(F.sum(F.abs(F.col("score") - F.col("earlier")))).first()[0] or 0.0) < tolerance:
            break
    return scores


def judge_urls(pages: DataFrame, rules: DataFrame, block_share: float = BLOCK_SHARE) -> DataFrame:
    """Per page: ``host``, ``path``, ``rule``, ``verdict`` and the host's ``trust`` and ``distrust``.

    A host that neither trust nor distrust reaches is allowed, and so are
    pages without a host. Repeated pages get the same verdict.
    """
    ruled = stored(match_rules(pages, rules), "url-rules")
    seeds = (
        ruled.where("ruled IS NOT NULL")
        .groupBy(F.when(F.col("ruled") == "allow", "trust").otherwise("distrust").alias("kind"), "host")
        .agg(F.count(F.lit(1)).alias("score"))
    )
    scores = spread_trust(host_references(pages), seeds)
    by_host = scores.groupBy(F.col("host").alias("scored_host")).agg(
        *[F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("score"))), F.lit(0.0)).alias(kind) for kind in ("trust", "distrust")]
    )
    blocked = F.col("distrust") > block_share * (F.col("trust") + F.col("distrust"))
    return ruled.join(by_host, F.col("scored_host") == F.col("host"), "left").select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce("ruled", F.when(blocked, "block").otherwise("allow")).alias("verdict"),
        "trust",
        "distrust",
    )
