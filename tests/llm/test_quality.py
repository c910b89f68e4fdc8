import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import ODD_TEXTS, documents, prose
from tillroll.llm.quality import (
    CORE_SHARE,
    TOLERANCES,
    chi_squared_quantile,
    chi_squared_share,
    judge_documents,
    keep_good_documents,
    least_determinants,
    text_statistics,
)


def counts(text):
    """The statistics of one text, by definition."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    times = {}
    for w in windows:
        times[w] = times.get(w, 0) + 1
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_counts_match_their_definitions(spark):
    rng = random.Random(4)
    texts = ODD_TEXTS + ["a b c d e a b c d e", "a a a a a a", "a b c d e f\n" * 9, "x #|< $\n\n x #|< $\r\n$"]
    texts += ["".join(rng.choice(["a", "b", " ", "\n", "é", "#", " "]) for _ in range(rng.randrange(400))) for _ in range(60)]
    found = text_statistics(documents(spark, list(enumerate(texts))), "doc_id").collect()
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found}
    assert got == {i: counts(text) for i, text in enumerate(texts)}


def test_outliers_go_and_ordinary_documents_stay(spark):
    rng = random.Random(5)
    # Junk made up for this test: symbols glued to every word.
    junk = {i for i in range(1200) if i % 12 == 0}
    rows = [
        (i, re.sub(r"(\w+)", r"\1###", prose(rng, 200)) if i in junk else prose(rng, rng.randrange(12, 900)), "en", f"s{i % 2}")
        for i in range(1200)
    ]
    kept = {r.doc_id for r in keep_good_documents(documents(spark, rows)).collect()}
    assert kept == {i for i in range(1200) if i not in junk}


@pytest.mark.parametrize("kind", ["symbols", "equal lines", "repeated passages"])
def test_every_kind_of_junk_is_an_outlier(spark, kind):
    rng = random.Random(kind)

    def junk():  # made up for this test; it passes the base rules
        words = prose(rng, 800).split()
        if kind == "symbols":
            return " | ".join(words[:60])
        if kind == "equal lines":
            return "\n".join(f"{' '.join(words[i : i + 9])}\nreply" for i in range(0, 360, 9))
        return " ".join(words + words[:80])

    rows = [(i, junk() if i % 12 == 0 else prose(rng, rng.randrange(12, 900)), "en", "s") for i in range(600)]
    found = judge_documents(documents(spark, rows)).collect()
    assert not any(r.base_failed for r in found)
    assert {r.doc_id for r in found if not r.kept} == {i for i in range(600) if i % 12 == 0}


def test_short_texts_may_hold_a_symbol_or_an_equal_line(spark):
    rng = random.Random(12)
    extra = ["", " 5%", "\nyes\nyes", " $5 & more"]
    rows = [(i, prose(rng, 12 if i % 10 == 0 else 200) + (extra[i // 10 % 4] if i % 10 == 0 else ""), "en", "s") for i in range(600)]
    assert all(r.kept for r in judge_documents(documents(spark, rows)).collect())


def test_small_sources_are_judged_within_their_language(spark):
    rng = random.Random(13)
    # All texts are made up for this test: runs of characters without blanks, and symbols as junk.
    rare = [" ".join("".join(rng.choices("あいうえおかきくけこ", k=rng.randrange(20, 30))) for _ in range(20)) for _ in range(60)]
    rows = [(i, text, "ja", "small") for i, text in enumerate(rare)]
    rows += [(100 + i, prose(rng, 200), "en", f"s{i % 9}") for i in range(450)]
    rows += [(1000 + i, " | ".join(prose(rng, 60).split()), "en", "s1") for i in range(5)]
    found = {r.doc_id: r for r in judge_documents(documents(spark, rows)).collect()}
    assert len(found) == len(rows)
    assert {i for i, r in found.items() if not r.kept} == set(range(1000, 1005))
    assert {i for i, r in found.items() if r.distance is None} == set(range(60))


def test_a_small_source_borrows_the_estimate_of_a_large_one(spark):
    rng = random.Random(14)
    rows = [(i, prose(rng, 200), "en", "large" if i < 150 else "small") for i in range(170)]
    rows += [(200, " | ".join(prose(rng, 60).split()), "en", "small")]  # junk made up for this test
    found = judge_documents(documents(spark, rows)).collect()
    assert len(found) == len(rows) and [r.doc_id for r in found if not r.kept] == [200]


def test_odd_rows_and_clashing_columns(spark):
    rows = [(i % 5 or None, text, None, "s" if i % 2 else None) for i, text in enumerate(ODD_TEXTS)]
    docs = documents(spark, rows).withColumn("kept", F.lit(0)).withColumn("distance", F.lit("mine")).withColumn("row", F.lit(1))
    assert judge_documents(docs).count() == len(rows)
    assert keep_good_documents(docs).columns == docs.columns
    assert judge_documents(docs.limit(0)).count() == 0


def test_chi_squared_quantiles():
    # From published tables.
    assert chi_squared_quantile(0.95, 1) == pytest.approx(3.841, abs=1e-3)
    assert chi_squared_quantile(0.99, 4) == pytest.approx(13.277, abs=1e-3)


def test_estimate_is_the_best_core_found_by_brute_force(spark):
    """The estimate's determinant is as small as that of cores searched from many random starts in numpy."""
    rng = np.random.default_rng(15)
    names = list(TOLERANCES)
    good = rng.standard_normal((400, 4)) * [0.2, 0.1, 0.1, 0.2] + [1, 0, 0, 0]
    junk = rng.standard_normal((100, 4)) * 0.05 + [2, 1, 1, 1]
    vectors = np.concatenate((good, junk))
    spread = np.diag(np.square(list(TOLERANCES.values())))

    def determinant(core):
        return np.linalg.det(np.cov(core.T, bias=True) + spread)

    best = np.inf
    for _ in range(30):
        core = vectors[rng.choice(len(vectors), 20, replace=False)]
        for _ in range(30):
            away = vectors - core.mean(axis=0)
            distance = np.einsum("ij,jk,ik->i", away, np.linalg.inv(np.cov(core.T, bias=True) + spread), away)
            core = vectors[np.argsort(distance)[: int(CORE_SHARE * len(vectors))]]
        best = min(best, determinant(core))
    rows = spark.createDataFrame([(i, 1, *map(float, v)) for i, v in enumerate(vectors)], "doc_id long, group long, " + ", ".join(f"{n} double" for n in names))
    found = least_determinants(rows, names).first()
    inflate = CORE_SHARE / chi_squared_share(chi_squared_quantile(CORE_SHARE, 4), 6)
    covariance = np.array([[found[f"cov_{max(i, j)}_{min(i, j)}"] / inflate for j in range(4)] for i in range(4)])
    assert np.linalg.det(covariance + spread) == pytest.approx(best, rel=0.02)
    assert np.allclose([found[f"mean_{i}"] for i in range(4)], [1, 0, 0, 0], atol=0.05)
