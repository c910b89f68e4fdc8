import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.support import ODD_TEXTS, documents, prose
from tillroll.llm.fingerprints import Shard, Tree, choose_vantage, fingerprint, fingerprint_groups, halves, near_fingerprints

EVERY_BIT = np.uint64(2**64 - 1)


def print_by_votes(text, words=3):
    """The fingerprint counted bit by bit."""
    found = (text or "").encode().lower().split()
    runs = [b" ".join(found[i : i + words]) for i in range(max(1, len(found) - words + 1))] if found else []
    hashes = [xxhash.xxh64_intdigest(run, 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(prints, max_bits):
    """The smallest fingerprint that each one is connected to, by comparing all pairs."""
    roots = {p: p for p in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            least = min(roots[b] for b in prints if (a ^ b).bit_count() <= max_bits)
            if least < roots[a]:
                roots[a], changed = least, True
    return roots


def neighbours(rng, centre, count, flips):
    return [centre ^ sum(1 << bit for bit in rng.sample(range(64), flips)) for _ in range(count)]


def test_fingerprint_is_the_majority_of_all_runs():
    rng = random.Random(1)
    for text in [*ODD_TEXTS, prose(rng, 400), "A b", "a B c", "same same same same same", prose(rng, 50, 3)]:
        assert fingerprint(text) == print_by_votes(text)


def test_hash_is_that_of_spark(spark):
    text = "a run of wörds, longer than thirty-two bytes"
    assert spark.range(1).select(F.xxhash64(F.lit(text))).first()[0] % 2**64 == xxhash.xxh64_intdigest(text.encode(), 42)


@pytest.mark.parametrize("flips", [0, 2, 5])
def test_groups_match_a_comparison_of_all_pairs(spark, flips):
    rng = random.Random(flips)
    prints = {rng.getrandbits(64) for _ in range(150)} | {0, 2**64 - 1}
    for centre in rng.sample(sorted(prints), 4):
        prints |= set(neighbours(rng, centre, 60, flips)) | set(neighbours(rng, centre, 20, 3)) | set(neighbours(rng, centre, 20, 4))
    expected = components(sorted(prints), 3)
    rows = spark.createDataFrame([(p - 2**64 if p >> 63 else p,) for p in prints], "fingerprint bigint")
    links = near_fingerprints(rows, sample=400, shard=20).collect()
    roots = {p: p for p in prints}
    for _ in range(len(prints)):
        before = dict(roots)
        for a, b in links:
            a, b = a % 2**64, b % 2**64
            roots[a] = roots[b] = min(roots[a], roots[b])
        if roots == before:
            break
    assert roots == expected


def test_crowded_and_spread_shards_find_the_same_links():
    rng = random.Random(3)
    centre = rng.getrandbits(64)
    # So many near fingerprints that no border tells them apart.
    crowd = sorted({centre, *neighbours(rng, centre, 700, 2), *neighbours(rng, centre, 300, 4), *neighbours(rng, centre, 300, 7)})
    prints = np.array(crowd, np.uint64)
    assert choose_vantage(prints[np.bitwise_count(prints ^ np.uint64(centre)) <= 2], np.uint64(0xFFFFFFFF), 1) is None
    by_ball, by_pairs, by_tree = (Shard(prints, 3) for _ in range(3))
    everyone = np.arange(len(prints))
    by_ball.search_crowd(everyone)
    by_pairs.compare(everyone, everyone)
    for mask, reach in halves(3):
        by_tree.search(everyone, np.uint64(mask), reach)
    assert (by_ball.roots() == by_pairs.roots()).all()
    assert (by_tree.roots() == by_pairs.roots()).all()


def test_every_near_pair_shares_a_shard():
    rng = np.random.default_rng(4)
    prints = np.unique(rng.integers(0, 2**64, 2000, np.uint64))
    for mask, reach in halves(3):
        tree = Tree(prints, mask, reach, 16)
        one_off = prints ^ (np.uint64(1) << rng.integers(0, 64, len(prints)).astype(np.uint64))
        held = [set(here.tolist()) for _, here in tree.shards(np.concatenate((prints, one_off)))]
        assert len(held) > 20
        for a, b in zip(prints[:200].tolist(), one_off[:200].tolist(), strict=True):
            assert any(a in shard and b in shard for shard in held)


def test_odd_rows_and_clashing_columns(spark):
    rng = random.Random(5)
    text = prose(rng, 300)
    rows = list(enumerate([*ODD_TEXTS, text, text, text + " more"], 10))
    docs = documents(spark, [*rows, rows[-1]]).withColumn("fingerprint", F.lit("mine")).withColumn("component_id", F.lit(1))
    found = fingerprint_groups(docs).collect()
    assert len(found) == len(rows) + 1
    by_id = {r.doc_id: r for r in found}
    assert {i: r.fingerprint for i, r in by_id.items()} == {i: f"{print_by_votes(t):016x}" for i, t in rows}
    assert by_id[11].component_id == by_id[12].component_id == 10  # no words: linked by fingerprint 0
    assert {r.component_id for i, r in by_id.items() if i >= 18} == {18}
    assert fingerprint_groups(docs.limit(0)).count() == 0
