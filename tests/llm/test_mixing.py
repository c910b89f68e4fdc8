import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.support import ODD_TEXTS, documents, prose
from tillroll.llm.mixing import mix_sources, mixing_plan, source_rates


def targets_by_resharing(sizes, weights, limit):
    """The targets found step by step: whoever is above its limit stops there, the rest share again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    fixed = {s: 0.0 for s in order if not sizes[s]}
    while True:
        left = sum(sizes.values()) - sum(fixed.values())
        rest = [s for s in order if s not in fixed]
        share = {s: left * weight[s] / sum(weight[r] for r in rest) for s in rest}
        above = {s: limit * sizes[s] for s in rest if share[s] > limit * sizes[s]}
        if not above:
            return fixed | share
        fixed |= above


def test_targets_match_repeated_resharing(spark):
    rng = random.Random(1)
    for sizes in ({"a": 5, "b": 100, "c": 3, None: 40}, {"é": 10, "z": 10, "A": 0}, {"only": 7}):
        rows = [(i, prose(rng, n), "en", s) for i, (s, n) in enumerate(sizes.items())]
        got = {r.source: r for r in source_rates(documents(spark, rows)).collect()}
        for source, target in targets_by_resharing(sizes, (1, 2, 3), 3).items():
            assert got[source].target == pytest.approx(target)
            assert got[source].source_size == sizes[source]


def test_copies_follow_the_rate_and_reruns_agree(spark):
    rng = random.Random(2)
    rows = [(i, prose(rng, 20), "en", f"s{i % 3}" if i % 5 else None) for i in range(3000)]
    docs = documents(spark, rows)
    plan = mixing_plan(docs).collect()
    by_source = {}
    for r in plan:
        taken, target = by_source.get(r.source, (0, r.target))
        by_source[r.source] = (taken + r.copies * r["size"], target)
        assert r.copies <= 3
        assert abs(r.copies - r.target / r.source_size) < 1
    for taken, target in by_source.values():
        assert taken == pytest.approx(target, rel=0.1)
    expected = {r.doc_id: r.copies for r in plan if r.copies}
    for shuffled in (docs, docs.repartition(7, "text")):
        assert dict(Counter(r.doc_id for r in mix_sources(shuffled).collect())) == expected


def test_odd_rows_and_clashing_columns(spark):
    rows = [(i % 4 or None, text, None, None) for i, text in enumerate(ODD_TEXTS)]
    docs = documents(spark, rows).withColumn("copies", F.lit("mine")).withColumn("rate", F.lit(1)).withColumn("row", F.lit(2))
    mixed = mix_sources(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == len(rows)  # the only source keeps its size
    assert mix_sources(docs.limit(0)).count() == 0
    assert mix_sources(docs.where("text IS NULL")).count() == 0  # no words, rate 0
