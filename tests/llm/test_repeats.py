import hashlib
import random
from collections import Counter

import pytest

from tests.llm.support import ODD_TEXTS, documents, prose
from tillroll.llm import repeats
from tillroll.llm.repeats import SuffixFamily, remove_repeats, rows_with


def without_repeats(texts, length):
    """The result by looking at every string of ``length`` bytes."""
    data = [(text or "").encode() for text in texts]
    times = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    found = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if times[d[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        spans = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        kept = bytes(b for b, g in zip(d, gone, strict=True) if not g)
        found.append((len(d), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return found


@pytest.mark.parametrize("length, batches", [(40, 1), (40, 3), (400, 2)])
def test_removed_bytes_match_looking_at_every_string(spark, length, batches):
    rng = random.Random(length + batches)
    passages = [prose(rng, n) for n in (3, 8, 10, 12, 30, 90, 200)]
    texts = ODD_TEXTS[:6] + ["ab" * 300, "x" * 450, "x" * length, passages[-1], passages[-1]]
    for _ in range(60):
        pieces = [rng.choice(passages) if rng.random() < 0.4 else prose(rng, rng.randrange(60)) for _ in range(rng.randrange(1, 6))]
        text = "é ".join(pieces)
        at = rng.randrange(len(text) + 1)
        texts += [text] if rng.random() < 0.7 else [text, text[:at] + "?" + text[at:]]
    found = remove_repeats(documents(spark, list(enumerate(texts))), length, batches).collect()
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in found}
    assert got == dict(enumerate(without_repeats(texts, length)))


def test_levels_merge_like_a_binary_counter(spark):
    family = SuffixFamily(spark, 40)
    levels = []
    for i in range(5):
        family.add(documents(spark, [(i, prose(random.Random(i), 50))]))
        levels.append(sorted(family.levels))
    assert levels == [[0], [1], [0, 1], [2], [0, 2]]


def test_an_empty_table(spark):
    assert remove_repeats(documents(spark, [(1, "x")]).limit(0)).count() == 0


def test_common_and_rare_keys_find_the_same_rows(spark, monkeypatch):
    monkeypatch.setattr(repeats, "COMMON", 2)
    rows = spark.createDataFrame([(k, i) for k, n in enumerate([50, 9, 9, 3, 1, 7]) for i in range(n)], "k long, i long")
    keys = spark.createDataFrame([(0, 50), (1, 9), (2, 9), (3, 3)], "k long, times long")
    found = Counter(r.k for r in rows_with(rows, keys, "k").collect())
    assert found == {0: 50, 1: 9, 2: 9, 3: 3}
