import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import ODD_TEXTS, documents, prose
from tillroll.llm.near_duplicates import Region, band_rows, band_signatures, keep_one_of_each, near_duplicates


def shingles(text, size):
    lowered = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}


def components(texts, size, percent):
    """Components by comparing all pairs."""
    sets = [shingles(text, size) for text in texts]
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return [(len(s), r) for s, r in zip(sets, root, strict=True)]


def edited(rng, text, share):
    return " ".join(f"e{rng.randrange(999)}" if rng.random() < share else word for word in text.split())


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80)])
def test_components_match_comparing_all_pairs(spark, size, percent):
    rng = random.Random(size)
    texts = ODD_TEXTS + ODD_TEXTS[3:6] + ["One", "A b", "a  B", "a b c d"]
    for _ in range(40):
        origin = prose(rng, rng.choice([3, 6, 12, 20, 40, 90, 200, 700]))
        texts += [origin] + [edited(rng, origin, rng.choice([0, 0.005, 0.01, 0.02, 0.04])) for _ in range(rng.randrange(6))]
        cut = origin.split()
        texts.append(" ".join(cut[: int(len(cut) * rng.uniform(0.75, 1))]))
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(documents(spark, list(enumerate(texts))), size, percent).collect()}
    assert found == dict(enumerate(components(texts, size, percent)))


def test_similar_sets_always_agree_on_a_band():
    rng = np.random.default_rng(7)
    for percent in (80, 90):
        for size in [*range(1, 60), 100, 333, 2000]:
            one = np.sort(rng.integers(0, 1 << 63, size, np.uint64))
            fewer = size - size * (100 - percent) // 100
            other = np.sort(rng.choice(one, fewer, replace=False))
            signatures = band_signatures([one, other], percent)
            assert (signatures[:, 0] == signatures[:, 1]).any()


def test_pivots_join_a_large_region_exactly():
    rng = np.random.default_rng(8)
    sets = []
    for _ in range(12):
        origin = rng.integers(0, 1 << 63, 120, np.uint64)
        for _ in range(30):
            new = rng.integers(0, 1 << 63, rng.integers(0, 12), np.uint64)
            sets.append(np.sort(np.concatenate((origin[len(new) :], new))))
    region = Region(sets, 90)
    region.join(np.arange(len(sets)))
    root = np.arange(len(sets))
    for i, a in enumerate(sets):
        for j in range(i):
            both = np.intersect1d(a, sets[j]).size
            if 100 * both >= 90 * (len(a) + len(sets[j]) - both):
                root[root == max(root[i], root[j])] = min(root[i], root[j])
    assert region.labels.tolist() == root.tolist()


def test_regions_of_many_tasks_lose_no_link(spark):
    rng = random.Random(11)
    texts = []
    for _ in range(3):
        text = prose(rng, 150)
        for _ in range(40):  # a chain of edits, whose ends are far apart
            texts.append(text)
            text = edited(rng, text, 0.02)
    rng.shuffle(texts)
    docs = documents(spark, list(enumerate(texts)))
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, 3, 90, task_shingles=1500).collect()}
    assert found == dict(enumerate(components(texts, 3, 90)))


def test_one_of_each_stays_and_columns_are_kept(spark):
    text = prose(random.Random(9), 50)
    docs = documents(spark, [(3, text), (1, text), (2, text + " more"), (7, None), (8, None), (None, "alone")])
    docs = docs.withColumn("root", F.lit(1)).withColumn("component_id", F.lit("mine"))
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {1, 7, 8, None}
    assert near_duplicates(docs.limit(0)).count() == 0


def test_one_row_stays_of_repeated_and_missing_ids(spark):
    rng = random.Random(10)
    twice, unnamed, mixed = (prose(rng, 50) for _ in range(3))
    rows = [(1, twice), (1, twice), (2, prose(rng, 50)), (None, unnamed), (None, unnamed), (None, unnamed + " more"), (None, mixed), (5, mixed)]
    kept = keep_one_of_each(documents(spark, rows)).collect()
    assert sorted(str(r.doc_id) for r in kept) == ["1", "2", "5", "None"]
    assert {r.text for r in kept if r.doc_id is None} <= {unnamed, unnamed + " more"}


def test_band_rows_connect_sets_that_agree_on_a_band():
    rng = np.random.default_rng(11)
    names = rng.permutation(60).astype(np.int64) - 20
    bands = rng.integers(0, 400, (5, 60)).astype(np.uint64)
    rows = band_rows(names, bands)

    def groups(pairs):
        root = {name: name for name in names.tolist()}
        for a, b in pairs:
            low, high = sorted((root[a], root[b]))
            root = {name: low if at == high else at for name, at in root.items()}
        return root

    expected = [(a, b) for i, a in enumerate(names.tolist()) for j, b in enumerate(names.tolist()) if np.isin(bands[:, i], bands[:, j]).any()]
    linked = rows[rows["linked"]]
    assert groups(zip(linked["key"], linked["set_id"], strict=True)) == groups(expected)
    smallest = rows[~rows["linked"]].set_index("key")["set_id"].to_dict()
    assert smallest == {int(v): int(names[(bands == v).any(axis=0)].min()) for v in np.unique(bands)}


def test_no_single_shingle_keeps_similar_sets_apart():
    one = np.sort(np.random.default_rng(12).integers(1 << 33, 1 << 63, 1000, np.uint64))
    other = np.concatenate((np.array([5], np.uint64), one[1:]))  # its upper half is 0
    signatures = band_signatures([one, other], 90)
    assert (signatures[:, 0] == signatures[:, 1]).mean() > 0.8
