"""Long repeated passages, found through a logarithmic family of suffix arrays.

Only some suffixes are indexed. Of every string of ``length`` bytes, the
quarter-length piece with the smallest hash is an anchor; equal strings have the
same anchor at the same place, so no long match goes without one. An array
holds the suffixes that begin at anchors, ordered by a hash of their first
quarter length, next to a hash of the text around them.

Each new batch of documents gets an array of its own, which is scanned against
those of the levels before it for suffixes that begin alike. Two arrays of one
level merge into one of the next, so an index over n batches has at most
log2(n) + 1 arrays, and a suffix is rewritten at most that often.

Most matches are settled by the hashes alone. Around the ends of matches, runs
of strings are cut into shorter ones and compared again, and in the end the few
strings at the very end one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.frames import stored
from tillroll.llm.shingles import BASE, mix, powers
from tillroll.sinks.work import new_work_folder

LENGTH = 400
PIECE = 1 << 20
# Strings compared together around the end of a match.
STEP = 16
# How many keys of a join are taken as common, see rows_with.
COMMON = 1000
CODES = np.random.default_rng(5).integers(1, 1 << 63, 256, np.uint64)


class Hashes:
    """Hashes of any substring of ``data``, from running sums."""

    def __init__(self, data: np.ndarray):
        self.back = powers(pow(BASE, -1, 1 << 64), len(data) + 1)
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(CODES[data] * powers(BASE, len(data)), dtype=np.uint64)))

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.back[start] + (end - start).astype(np.uint64))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` successive values, from running minima of blocks."""
    count = len(values) - width + 1
    blocks = np.pad(values, (0, -len(values) % width), constant_values=np.iinfo(np.uint64).max).reshape(-1, width)
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backward[:count], forward[width - 1 : width - 1 + count])


def sample_suffixes(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of strings of ``length`` bytes that share their anchor.

    Returns, per run, the first and last start of its strings, the hash of the
    anchor's piece, and the hash of all text the run covers.
    """
    size = length // 4
    found = []
    for begin in range(0, len(data) - length + 1, PIECE):
        piece = data[begin : begin + PIECE + length - 1]
        hashes = Hashes(piece)
        at = np.arange(len(piece) - size + 1)
        keys = hashes.of(at, at + size)
        # The place in the low bits makes the first of equal pieces the smallest.
        ranked = (keys & ~np.uint64(0xFFFFFFFF)) | at.astype(np.uint64)
        anchors = (sliding_minimum(ranked, length - size + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        first = np.flatnonzero(np.concatenate(([True], anchors[1:] != anchors[:-1])))
        last = np.concatenate((first[1:], [len(anchors)])) - 1
        anchor = anchors[first]
        around = mix(hashes.of(first, last + length) + (anchor - first).astype(np.uint64))
        found.append((first + begin, last + begin, keys[anchor].view(np.int64), around.view(np.int64)))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else tuple(np.empty(0, np.int64) for _ in range(4))


def as_bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode(), np.uint8)


def rows_with(rows: DataFrame, keys: DataFrame, *on: str) -> DataFrame:
    """The ``rows`` whose key is among ``keys``, which tell how many ``times`` each occurs.

    A passage may stand in a third of all documents. The most common keys are
    sent to every task, and their rows stay where they are; what is left of the
    rest holds no key with more than a thousandth of the rows.
    """
    common = F.broadcast(keys.orderBy(F.col("times").desc(), *on).limit(COMMON).select(*on))
    others = rows.join(common, [*on], "left_anti").join(keys.select(*on), [*on], "left_semi")
    return rows.join(common, [*on], "left_semi").unionByName(others)


class SuffixFamily:
    """Arrays of suffixes by level, and the beginnings that occur more than once."""

    def __init__(self, spark: SparkSession, length: int = LENGTH):
        self.spark, self.length = spark, length
        self.levels: dict[int, str] = {}
        self.repeated: list[DataFrame] = []

    def suffixes(self, documents: DataFrame) -> DataFrame:
        length, kind = self.length, documents.schema["doc_id"].dataType.simpleString()

        def sample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for begin in range(0, len(batch), 200):
                    part = batch.iloc[begin : begin + 200]
                    runs = [sample_suffixes(as_bytes(text), length) for text in part["text"]]
                    columns = dict(zip(("first", "last", "beginning", "around"), map(np.concatenate, zip(*runs, strict=True)), strict=True))
                    yield pd.DataFrame({"doc_id": np.repeat(part["doc_id"].to_numpy(), [len(r[0]) for r in runs]), **columns})

        return documents.select("doc_id", "text").mapInPandas(
            sample, f"doc_id {kind}, first int, last int, beginning bigint, around bigint"
        )

    def write_array(self, suffixes: DataFrame) -> str:
        """Write suffixes in order to a new folder; those of a very common beginning may fill several files."""
        folder = new_work_folder(self.spark, "suffix-array")
        suffixes.hint("rebalance", F.col("beginning")).sortWithinPartitions("beginning").write.parquet(folder)
        return folder

    def read(self, folders: list[str]) -> DataFrame:
        return self.spark.read.parquet(*folders)

    def add(self, documents: DataFrame) -> None:
        """Index a batch: scan it against every level, then merge levels of equal size."""
        array = self.write_array(self.suffixes(documents))
        own = self.read([array]).groupBy("beginning").agg(F.count(F.lit(1)).alias("times"))
        if self.levels:
            older = self.read([*self.levels.values()]).select(F.col("beginning").alias("older")).distinct()
            own = own.join(older, F.col("older") == F.col("beginning"), "left").where("times > 1 OR older IS NOT NULL")
        else:
            own = own.where("times > 1")
        self.repeated.append(stored(own.select("beginning", "times"), "repeated-beginnings"))
        level = 0
        while level in self.levels:
            merged = [array, self.levels.pop(level)]
            array = self.write_array(self.read(merged))
            for folder in merged:
                self.discard(folder)
            level += 1
        self.levels[level] = array

    def discard(self, folder: str) -> None:
        """Delete an array that this family wrote and has merged into another."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)

    def matches(self, documents: DataFrame) -> DataFrame:
        """``doc_id``, ``start`` and ``end`` of the bytes covered by strings that start twice or more.

        ``documents`` are all that were added. Ranges may overlap.
        """
        length, kind = self.length, documents.schema["doc_id"].dataType.simpleString()
        repeated = reduce(DataFrame.union, self.repeated).groupBy("beginning").agg(F.sum("times").alias("times"))
        runs = rows_with(self.read([*self.levels.values()]), stored(repeated, "repeated-beginnings"), "beginning")
        whole, unsettled = self.settle(
            runs.select("doc_id", F.col("first").alias("run"), "first", "last", F.col("beginning").alias("core"),
                        F.col("around").alias("cover"), F.lit(False).alias("settled"))
        )

        # The text of the runs around the ends of matches, cut out once, so documents need not move again.
        def cut_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                rows = []
                for doc_id, text, places in zip(batch["doc_id"], batch["text"], batch["places"], strict=True):
                    data = (text or "").encode()
                    rows += [(doc_id, p["first"], p["last"], p["settled"], data[p["first"] : p["last"] + length]) for p in places]
                yield pd.DataFrame(rows, columns=["doc_id", "run", "last", "settled", "text"]).astype({"doc_id": batch["doc_id"].dtype})

        wanted = unsettled.groupBy(F.col("doc_id").alias("of_id")).agg(F.collect_list(F.struct("first", "last", "settled")).alias("places"))
        texts = stored(
            documents.select("doc_id", "text")
            .join(wanted, F.col("of_id").eqNullSafe(F.col("doc_id")))
            .select("doc_id", "text", "places")
            .mapInPandas(cut_out, f"doc_id {kind}, run int, last int, settled boolean, text binary"),
            "texts-of-runs",
        )
        rows = f"doc_id {kind}, run int, first int, last int, core bigint, cover bigint, settled boolean"
        steps = texts.withColumn("first", F.col("run")).mapInPandas(cut_runs(length, STEP), rows)
        stepwise, unsettled = self.settle(steps)
        open_steps = unsettled.select(F.col("doc_id").alias("of_id"), F.col("run").alias("of_run"), "first", "last", "settled")
        singles = (
            texts.select("doc_id", "run", "text")
            .join(open_steps, F.col("of_id").eqNullSafe(F.col("doc_id")) & (F.col("of_run") == F.col("run")))
            .select("doc_id", "run", "first", "last", "settled", "text")
            .mapInPandas(cut_runs(length, 1), rows)
        )
        return whole.union(stepwise).union(self.settle(singles)[0])

    def settle(self, runs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """What is certain about runs of strings, and one run of every kind that needs a closer look.

        ``core`` is a hash of text that all strings of a run hold, ``cover`` one
        of all their text. Where covers are equal, all strings occur twice. A
        core that no other run has rules all of them out. Runs with the same
        core and different covers may share some strings. Those ``settled``
        before only serve to be compared with.
        """
        runs = stored(runs, "runs")
        kinds = stored(
            runs.groupBy("core", "cover").agg(
                F.count(F.lit(1)).alias("times"), F.max("settled").alias("settled"), F.min(F.struct("doc_id", "run", "first", "last")).alias("shown")
            ),
            "kinds-of-runs",
        )
        certain = rows_with(runs.where("NOT settled"), kinds.where("times > 1"), "core", "cover")
        mixed = stored(kinds.groupBy("core").agg(F.count(F.lit(1)).alias("times")).where("times > 1"), "mixed-cores")
        unsettled = rows_with(kinds, mixed, "core").select("shown.*", (F.col("settled") | (F.col("times") > 1)).alias("settled"))
        return certain.select("doc_id", F.col("first").alias("start"), (F.col("last") + self.length).alias("end")), unsettled


def cut_runs(length: int, width: int):
    """A function that cuts runs of strings into runs of ``width`` strings at most.

    Cuts lie at fixed distances from the run's anchor, so equal strings come to
    lie in runs with the same core. With a width of 1, core and cover are the string.
    """

    def cut(run: int, first: int, last: int, data: np.ndarray) -> tuple[np.ndarray, ...]:
        hashes, low, high = Hashes(data), first - run, last - run
        if width == 1:
            low = high = np.arange(low, high + 1)
            core = cover = hashes.of(low, low + length)
        else:
            at = np.arange(high, low + length - length // 4 + 1)
            ranked = (hashes.of(at, at + length // 4) & ~np.uint64(0xFFFFFFFF)) | at.astype(np.uint64)
            anchor = at[ranked.argmin()]
            step = np.arange((anchor - high) // width, (anchor - low) // width + 1)
            nearest = anchor - step * width
            core = mix(hashes.of(nearest, nearest - width + 1 + length) + step.astype(np.uint64))
            low, high = np.maximum(nearest - width + 1, low), np.minimum(nearest, high)
            cover = hashes.of(low, high + length)
        return low + run, high + run, core.view(np.int64), cover.view(np.int64)

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [
                cut(run, first, last, np.frombuffer(text, np.uint8))
                for run, first, last, text in zip(batch["run"], batch["first"], batch["last"], batch["text"], strict=True)
            ]
            if found:
                columns = dict(zip(("first", "last", "core", "cover"), map(np.concatenate, zip(*found, strict=True)), strict=True))
                origin = batch[["doc_id", "run", "settled"]].loc[batch.index.repeat([len(f[0]) for f in found])].reset_index(drop=True)
                yield origin.assign(**columns)[["doc_id", "run", "first", "last", "core", "cover", "settled"]]

    return rows


def remove_ranges(texts: pd.Series, ranges: pd.Series) -> pd.DataFrame:
    """What is left of each text without its ranges, as counts and a digest."""
    found = []
    for text, removed in zip(texts, ranges, strict=True):
        data = (text or "").encode()
        kept, at, gone, spans = [], 0, 0, 0
        end = -1
        for span in sorted((r["start"], r["end"]) for r in removed) if removed is not None else ():
            if span[0] > end:
                spans += 1
                kept.append(data[max(at, 0) : span[0]])
                gone += span[1] - span[0]
                end = at = span[1]
            elif span[1] > end:
                gone += span[1] - end
                end = at = span[1]
        kept.append(data[at:])
        found.append((len(data), gone, spans, hashlib.sha256(b"".join(kept)).hexdigest()))
    return pd.DataFrame(found, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])


def remove_repeats(documents: DataFrame, length: int = LENGTH, batches: int = 2) -> DataFrame:
    """Per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256``.

    Every byte goes that lies in a string of ``length`` bytes (UTF-8) which
    also starts elsewhere in the table, be it in the same document. Missing
    texts are empty. Rows must differ in ``doc_id``; a missing id is one more.
    """
    family = SuffixFamily(documents.sparkSession, length)
    for batch in range(batches):
        family.add(documents.where(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == batch))
    ranges = (
        family.matches(documents)
        .groupBy(F.col("doc_id").alias("of_id"))
        .agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    )
    removed = F.pandas_udf(remove_ranges, "n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string")
    return (
        documents.select("doc_id", "text")
        .join(ranges, F.col("of_id").eqNullSafe(F.col("doc_id")), "left")
        .select("doc_id", removed("text", "ranges").alias("left"))
        .select("doc_id", "left.*")
    )
