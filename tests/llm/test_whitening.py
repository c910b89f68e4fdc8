import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm.whitening import fit_whitener, whiten

SCHEMA = "vec_id bigint, embedding array<float>"


def plainly(vectors, count=8):
    """Whitened vectors, shares of variance and deviations, from the whole covariance matrix."""
    x = np.floor(1024 * np.asarray(vectors, np.float32).astype(float)).astype(np.int64) + 100_000
    away = len(x) * x - x.sum(axis=0)
    centred = away / len(x)
    values, directions = np.linalg.eigh(centred.T @ centred / len(x))
    values, directions = values[::-1], directions[:, ::-1]
    return centred @ directions[:, :count] / np.sqrt(values[:count]), values[:count] / values.sum(), [sum(int(a) ** 2 for a in row) for row in away]


@pytest.mark.parametrize("size", [3, 40])
def test_components_match_the_covariance(spark, size):
    rng = np.random.default_rng(size)
    vectors = rng.standard_normal((400, size)) * np.linspace(1, 3, size) + 5
    frame = spark.createDataFrame([(i, row) for i, row in enumerate(vectors.tolist())], SCHEMA)
    for dealt in (frame, frame.repartition(5)):
        whitener = fit_whitener(dealt)
        rows = {r.vec_id: r for r in whiten(dealt, whitener).collect()}
        white, shares, deviations = plainly(vectors)
        got = np.array([rows[i].whitened for i in range(400)])
        assert np.allclose(got * np.sign((got * white).sum(axis=0)), white, atol=1e-9)
        assert np.allclose(whitener.explained, shares, rtol=1e-9)
        assert [int(rows[i].deviation) for i in range(400)] == deviations
        assert whitener.identity_error < 1e-9


def test_few_dimensions_give_few_components(spark):
    rng = np.random.default_rng(1)
    flat = np.repeat(rng.integers(-2000, 2000, (50, 2)) / 1024, 10, axis=1)  # twenty entries, two of them free
    whitener = fit_whitener(spark.createDataFrame([(i, row) for i, row in enumerate(flat.tolist())], SCHEMA))
    assert len(whitener.variances) == 2
    assert whitener.explained.sum() == pytest.approx(1)


def test_odd_rows_and_clashing_columns(spark):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((30, 4)).tolist()
    odd = [None, [], [1.0, None, 2.0, 3.0], [float("nan")] * 4, [float("inf"), 0.0, 0.0, 0.0], [1e30, 0.0, 0.0, 0.0], [1.0, 2.0]]
    rows = [*enumerate(vectors), (0, vectors[0]), (None, vectors[1]), *((100 + i, v) for i, v in enumerate(odd))]
    frame = spark.createDataFrame(rows, SCHEMA).withColumn("whitened", F.lit("mine")).withColumn("place", F.lit(1))
    whitener = fit_whitener(frame)
    found = whiten(frame, whitener).collect()
    assert sorted(r.vec_id for r in found if r.vec_id is not None) == sorted([0, *range(30)])
    assert sum(r.vec_id is None for r in found) == 1
    white, _, _ = plainly([*vectors, vectors[0], vectors[1]])
    assert np.allclose(np.abs(sorted(r.whitened[0] for r in found if r.vec_id == 0)), np.abs(white[0, 0]))


def test_nothing_to_whiten(spark):
    for rows in ([], [(1, None)], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        frame = spark.createDataFrame(rows, SCHEMA)
        assert fit_whitener(frame) is None
        assert whiten(frame, None).count() == 0
