"""Whitening of embeddings through Golub-Kahan-Lanczos bidiagonalisation.

The centred vectors are the rows of a tall matrix ``X`` that stays where Spark
reads it. Every step multiplies it with a few directions and its transpose with
the outcome, in one pass: each task returns a block of sums that is as large as
the directions, however many rows it read. The directions on either side are
kept orthogonal to all earlier ones. What remains is a small bidiagonal matrix,
whose singular values and vectors give the components and their deviations.

The long directions on the side of the rows are never stored. Each is ``X``
times a short vector, and that short vector stands for it.

Entries become whole numbers on a grid before anything is added up, so means
are exact and do not depend on the order of the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMPONENTS = 8
# Directions that each pass over the vectors adds.
BLOCK = 16
# Whole numbers per unit, and what is added to them.
GRID = 1024
OFFSET = 100_000
# Components count as found when their error is this small a part of the largest
# one, and directions as empty when so little is left of them.
TOLERANCE = 1e-13
LARGEST = float(1 << 52)
# A squared deviation is added up in three parts, which fit 64 bits each.
PART = 26


def sound_vectors(column: pa.ListArray, size: int | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per length of vector: the length, the rows with a sound vector, and these as whole numbers.

    Missing and empty vectors, and those with a missing or infinite entry or
    one beyond the range of exact whole numbers, are not sound. Only vectors of
    length ``size`` are returned if it is given.
    """
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    entries = np.floor(column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False) * GRID)
    starts = np.cumsum(lengths) - lengths
    for length in np.unique(lengths[lengths > 0]) if size is None else [size]:
        rows = np.flatnonzero(lengths == length)
        found = entries[starts[rows][:, None] + np.arange(length)]
        right = (np.abs(found) < LARGEST).all(axis=1)
        yield int(length), rows[right], found[right].astype(np.int64) + OFFSET


@dataclass
class Centre:
    """How many sound vectors there are, and their exact sum in each dimension."""

    count: int
    sums: np.ndarray

    def scaled(self, vectors: np.ndarray) -> np.ndarray:
        """``count`` times the distance of each entry from its mean, exactly."""
        return self.count * vectors - self.sums


@dataclass
class Whitener:
    """Principal components of centred vectors, largest first."""

    centre: Centre
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float

    def project(self, vectors: np.ndarray) -> np.ndarray:
        return self.centre.scaled(vectors) / self.centre.count @ (self.directions / np.sqrt(self.variances))


def find_centre(embeddings: DataFrame, column: str) -> Centre:
    """The centre of all sound vectors that have the most frequent length, the longest of equally frequent ones."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for length, _, vectors in sound_vectors(batch.column(0)):
                sums[length] = sums.get(length, 0) + np.concatenate(([len(vectors)], vectors.sum(axis=0)))
        for length, amounts in sums.items():
            yield pa.RecordBatch.from_pydict(
                {"length": pa.array([length] * len(amounts), pa.int32()), "place": pa.array(range(len(amounts)), pa.int32()), "amount": amounts}
            )

    rows = embeddings.select(column).mapInArrow(add, "length int, place int, amount bigint")
    sums = rows.groupBy("length", "place").agg(F.sum("amount").alias("amount")).where("place = 0 OR length > 0")
    counts = sums.where("place = 0 AND amount > 0").orderBy(F.desc("amount"), F.desc("length")).limit(1).collect()
    if not counts:
        return Centre(0, np.zeros(0, np.int64))
    found = sums.where(F.col("length") == counts[0]["length"]).orderBy("place").collect()
    return Centre(counts[0]["amount"], np.array([row["amount"] for row in found[1:]], np.int64))


def row_products(embeddings: DataFrame, column: str, centre: Centre) -> Callable[[np.ndarray], tuple[np.ndarray, float]]:
    """A function that returns ``Xᵀ(X v)`` for the columns ``v`` of a matrix, and the sum of all squares in ``X``."""

    def multiply(directions: np.ndarray) -> tuple[np.ndarray, float]:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, squares = np.zeros(directions.shape), 0.0
            for batch in batches:
                for _, _, vectors in sound_vectors(batch.column(0), len(centre.sums)):
                    rows = centre.scaled(vectors) / centre.count
                    total += rows.T @ (rows @ directions)
                    squares += float(np.einsum("ij,ij->", rows, rows))
            amounts = np.append(total.ravel(), squares)
            yield pa.RecordBatch.from_pydict({"place": pa.array(range(len(amounts)), pa.int32()), "amount": amounts})

        rows = embeddings.select(column).mapInArrow(add, "place int, amount double")
        sums = rows.groupBy("place").agg(F.sum("amount").alias("amount")).orderBy("place").toPandas()["amount"].to_numpy()
        return sums[:-1].reshape(directions.shape), float(sums[-1])

    return multiply


def orthonormal(columns: np.ndarray, earlier: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``columns`` add to the orthonormal ``earlier``; columns that add nothing go."""
    size = np.linalg.norm(columns)
    for _ in range(2):
        columns = columns - earlier @ (earlier.T @ columns)
    basis, sizes, _ = np.linalg.svd(columns, full_matrices=False)
    basis = basis[:, sizes > TOLERANCE * size][:, : len(columns) - earlier.shape[1]]
    return np.linalg.qr(basis - earlier @ (earlier.T @ basis))[0]


def bidiagonalise(multiply: Callable[[np.ndarray], tuple[np.ndarray, float]], size: int, wanted: int, block: int = BLOCK) -> tuple[np.ndarray, np.ndarray, float]:
    """The leading right singular vectors and squared singular values of ``X``, and the sum of its squares.

    ``right`` holds the directions v, ``short`` the vectors c of the directions
    u = X c, and ``back`` the products Xᵀu. Stops when the ``wanted`` leading
    ones are exact or no direction is left.
    """
    right, short, back, pictures = (np.zeros((size, 0)) for _ in range(4))
    fresh = orthonormal(np.random.default_rng(1).standard_normal((size, min(block, size))), right)
    while fresh.shape[1]:
        picture, squares = multiply(fresh)
        right, pictures = np.hstack((right, fresh)), np.hstack((pictures, picture))
        # u: X v without its parts along earlier ones, twice over, then made orthonormal among themselves.
        u, u_back = fresh, picture
        for _ in range(2):
            along = short.T @ u_back
            u, u_back = u - short @ along, u_back - back @ along
        lengths, turn = np.linalg.eigh((u.T @ u_back + u_back.T @ u) / 2)
        kept = lengths > TOLERANCE * max(squares, np.finfo(float).tiny)
        turn = turn[:, kept] / np.sqrt(lengths[kept])
        short, back = np.hstack((short, u @ turn)), np.hstack((back, u_back @ turn))
        _, sizes, turned = np.linalg.svd(back.T @ right, full_matrices=False)
        turned, sizes = turned[:wanted].T, sizes[:wanted] ** 2
        errors = np.linalg.norm(pictures @ turned - right @ turned * sizes, axis=0)
        if len(sizes) == min(wanted, size) and (errors <= TOLERANCE * sizes[0]).all():
            break
        fresh = orthonormal(back[:, back.shape[1] - turn.shape[1] :], right)
    return np.linalg.qr(right @ turned)[0], sizes, squares


def fit_whitener(embeddings: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> Whitener | None:
    """The ``components`` leading components of all sound vectors; fewer where the vectors span fewer dimensions.

    None if there is no sound vector or all are equal.
    """
    centre = find_centre(embeddings, column)
    if not centre.count:
        return None
    multiply = row_products(embeddings, column, centre)
    directions, sizes, squares = bidiagonalise(multiply, len(centre.sums), components)
    real = sizes > len(centre.sums) * TOLERANCE * squares
    if not real.any():
        return None
    directions, variances = directions[:, real], sizes[real] / centre.count
    # Measured on the vectors, not derived from the components: how far the outcome is from white.
    white = directions / np.sqrt(variances)
    error = np.abs(white.T @ multiply(white)[0] / centre.count - np.eye(len(variances))).max()
    return Whitener(centre, directions, variances, sizes[real] / squares, float(error))


def whiten(embeddings: DataFrame, whitener: Whitener | None, key: str = "vec_id", column: str = "embedding") -> DataFrame:
    """Per row with a sound vector: its ``key``, ``deviation`` and the array ``whitened``.

    ``deviation`` is the sum over all dimensions of the squared distance from
    the mean, times the square of the number of vectors, which makes it a whole
    number. Rows whose vector is missing, not sound or of another length than
    most are left out. Other columns are not looked at.
    """
    kind = embeddings.schema[key].dataType.simpleString()
    schema = f"{key} {kind}, high bigint, middle bigint, low bigint, whitened array<double>"

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches if whitener else ():
            for _, rows, vectors in sound_vectors(batch.column(1), len(whitener.centre.sums)):
                away = whitener.centre.scaled(vectors)
                high, low = away >> PART, away & ((1 << PART) - 1)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(rows)),
                        *[pa.array(np.einsum("ij,ij->i", a, b)) for a, b in ((high, high), (high, low), (low, low))],
                        pa.array(list(whitener.project(vectors)), pa.list_(pa.float64())),
                    ],
                    names=[key, "high", "middle", "low", "whitened"],
                )

    def part(name: str, bits: int):
        return F.col(name).cast("decimal(20,0)") * F.lit(1 << bits).cast("decimal(18,0)")

    deviation = (part("high", 2 * PART) + part("middle", PART + 1) + part("low", 0)).cast("decimal(38,0)")
    return embeddings.select(key, column).mapInArrow(project, schema).select(key, deviation.alias("deviation"), "whitened")
