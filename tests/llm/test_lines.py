import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tests.llm.support import ODD_TEXTS, documents
from tillroll.llm.lines import CuckooFilter, LineIndex, drop_common_lines


def key(line):
    return re.sub("[A-Z]", lambda c: c[0].lower(), line.strip(" \t\n\u000b\f\r"))


def cleaned(texts, least, long):
    """The documents without common lines, by counting."""
    held = Counter(k for text in texts for k in {key(line) for line in (text or "").split("\n")})
    return ["\n".join(s for s in (text or "").split("\n") if len(key(s)) < long or held[key(s)] < least) for text in texts]


def some_texts(seed):
    rng = random.Random(seed)
    lines = ["", " ", "é", "Menu", " menu ", "MENU\r", "é é", "x" * 90] + [f"line {i}" for i in range(60)]
    return ODD_TEXTS + ["\n".join(rng.choice(lines) for _ in range(rng.randrange(9))) for _ in range(80)]


def result(index, docs):
    return {r.doc_id: r.text for r in index.clean(docs).select("row.doc_id", "text").collect()}


def test_common_lines_match_counting(spark, scratch_dir):
    texts = some_texts(1)
    docs = documents(spark, list(enumerate(texts)))
    for least, long in ((10, 1), (3, 5)):
        index = LineIndex(spark, f"{scratch_dir}/{least}", least, long)
        index.add(docs)
        assert result(index, docs) == dict(enumerate(cleaned(texts, least, long)))


def test_documents_can_be_taken_back(spark, scratch_dir):
    first, second = some_texts(2), some_texts(3)
    docs = documents(spark, list(enumerate(first)))
    more = documents(spark, [(1000 + i, text) for i, text in enumerate(second)])
    index = LineIndex(spark, f"{scratch_dir}/index", 6)
    index.add(docs)
    alone = {bytes(r.key): r.documents for r in index.counts().collect()}
    index.add(more)
    assert result(index, docs) == dict(enumerate(cleaned(first + second, 6, 1)[: len(first)]))
    index.remove(more)
    assert {bytes(r.key): r.documents for r in index.counts().where("documents > 0").collect()} == alone
    assert result(index, docs) == dict(enumerate(cleaned(first, 6, 1)))


def test_filters_miss_nothing_and_forget_what_is_removed():
    digests = np.random.default_rng(4).integers(0, 1 << 63, (5000, 2), np.uint64)
    held = CuckooFilter.of_size(4000)
    assert held.add(digests[:4000])
    assert held.contains(digests[:4000]).all()
    assert held.contains(digests[4000:]).mean() < 0.01
    held.remove(digests[:2000])
    assert held.contains(digests[2000:4000]).all()
    assert held.contains(digests[:2000]).mean() < 0.01
    held.remove(digests[2000:4000])
    assert not held.buckets.any()


def test_the_first_document_keeps_a_common_line(spark):
    docs = documents(spark, [(i, "Shared line") for i in range(12)] + [(20, "own\nshared LINE"), (21, None), (None, "x")])
    docs = docs.withColumn("n_lines", F.lit("mine")).withColumn("keys", F.lit(1))
    kept = drop_common_lines(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id: r.text for r in kept.collect()} == {0: "Shared line", 20: "own", 21: None, None: "x"}
    assert drop_common_lines(docs.limit(0)).count() == 0


def test_an_index_can_be_reopened_and_extended(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr("tillroll.llm.lines.KEYS_PER_SHARD", 3)
    first, second = some_texts(4), some_texts(5)
    docs = documents(spark, list(enumerate(first)))
    LineIndex(spark, f"{scratch_dir}/kept", 6).add(documents(spark, list(enumerate(first[:20]))))
    index = LineIndex(spark, f"{scratch_dir}/kept", 6)
    shards = index.shards
    index.add(documents(spark, list(enumerate(first + second))[20:]))
    assert index.version == 2 and index.shards > shards
    again = LineIndex(spark, f"{scratch_dir}/kept", 6)
    assert result(again, docs) == dict(enumerate(cleaned(first + second, 6, 1)[: len(first)]))
