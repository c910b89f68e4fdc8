"""Reversible line dedup: cuckoo filters over exact reference counts.

The index keeps, for every line key, the exact number of documents that hold
it. Keys held by many documents are also in a cuckoo filter, one per shard of
the key space. Adding and removing documents changes the counts; keys that
cross the limit enter or leave their shard's filter, as these filters support
deletion. What was added can so be taken back, and the index is then as if it
had never been there.

Cleaning sends each document's keys to their shard. The small filter dismisses
nearly all of them there; only the rest meets the exact counts. Each shard is
dealt out in as many parts as its most common line needs, every part with its
own copy of the filter.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.frames import BLANKS, in_pieces, packed
from tillroll.sinks.work import new_work_folder

MIN_DOCUMENTS = 10
MIN_LENGTH = 1
KEYS_PER_SHARD = 200_000
LINES_PER_PART = 250_000
SLOTS = 4
MAX_KICKS = 500


class CuckooFilter:
    """A set of 16-byte digests kept as 16-bit fingerprints, with deletion.

    A fingerprint lies in one of two buckets of four slots; either bucket's
    number follows from the other's and the fingerprint. ``contains`` never
    misses a digest that was added, and errs on about 1 in 8000 others.
    """

    def __init__(self, buckets: np.ndarray):
        self.buckets = buckets  # shape (a power of two, SLOTS), 0: free

    @classmethod
    def of_size(cls, keys: int) -> CuckooFilter:
        return cls(np.zeros((1 << max(2, math.ceil(math.log2(max(1, keys) / SLOTS / 0.8))), SLOTS), np.uint16))

    def places(self, digests: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Fingerprints and both bucket numbers of an array of shape (n, 2) of uint64."""
        marks = (digests[:, 1] % np.uint64(65535) + np.uint64(1)).astype(np.uint16)
        first = digests[:, 0] % np.uint64(len(self.buckets))
        return marks, first, self.other(first, marks)

    def other(self, bucket, mark):
        return bucket ^ (np.asarray(mark, np.uint64) * np.uint64(0x5BD1E995) % np.uint64(len(self.buckets)))

    def contains(self, digests: np.ndarray) -> np.ndarray:
        marks, first, second = self.places(digests)
        return ((self.buckets[first] == marks[:, None]) | (self.buckets[second] == marks[:, None])).any(axis=1)

    def add(self, digests: np.ndarray) -> bool:
        """Add digests that are not in the set; False if they do not all fit."""
        for mark, first, second in zip(*self.places(digests), strict=True):
            bucket = first if (self.buckets[first] == 0).any() else second
            for kick in range(MAX_KICKS):
                free = np.flatnonzero(self.buckets[bucket] == 0)
                if len(free):
                    self.buckets[bucket, free[0]] = mark
                    break
                slot = kick % SLOTS
                mark, self.buckets[bucket, slot] = self.buckets[bucket, slot], mark
                bucket = self.other(bucket, mark)
            else:
                return False
        return True

    def remove(self, digests: np.ndarray) -> None:
        """Remove digests that are in the set."""
        for mark, first, second in zip(*self.places(digests), strict=True):
            for bucket in (first, second):
                held = np.flatnonzero(self.buckets[bucket] == mark)
                if len(held):
                    self.buckets[bucket, held[0]] = 0
                    break


def as_numbers(digests: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(map(bytes, digests)), np.uint64).reshape(-1, 2)


def line_keys(text: str | None, min_length: int) -> list[bytes | None]:
    """The digest of every line's key; None where the key is too short to count.

    The key is the line without blanks at its ends, A-Z lower-cased.
    """
    keys = []
    for line in (text or "").encode().lower().split(b"\n"):
        key = line.strip(BLANKS.encode())
        long = len(key) >= min_length and (len(key) >= 4 * min_length or len(key.decode()) >= min_length)
        keys.append(hashlib.blake2b(key, digest_size=16).digest() if long else None)
    return keys


class LineIndex:
    """Reference counts and filters over the lines of the documents added so far.

    ``folder`` keeps one version of both tables per change; the last one
    counts. Every row of an added table is one document, ids aside. An index
    made before in ``folder`` is taken up where it was left.
    """

    def __init__(self, spark: SparkSession, folder: str, min_documents: int = MIN_DOCUMENTS, min_length: int = MIN_LENGTH):
        self.spark, self.folder = spark, folder
        self.min_documents, self.min_length = min_documents, min_length
        self.version, self.shards = 0, 0
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/versions")
        if path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
            self.version, self.shards = spark.read.parquet(str(path)).agg(F.max(F.struct("version", "shards"))).first()[0]

    def keys_of(self, documents: DataFrame) -> DataFrame:
        """``doc_id`` and ``key`` for every distinct line key of every document."""
        least = self.min_length

        def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in in_pieces(batches):
                found = [list({key for key in line_keys(text, least) if key}) for text in batch["text"]]
                rows = pd.DataFrame({"doc_id": batch["doc_id"], "key": found}).explode("key")
                yield rows[rows["key"].notna()]

        kind = documents.schema["doc_id"].dataType.simpleString()
        return documents.select("doc_id", "text").mapInPandas(keys, f"doc_id {kind}, key binary")

    def counts(self, version: int | None = None) -> DataFrame:
        """``key`` and ``documents``, the exact number of documents that hold it."""
        version = self.version if version is None else version
        if not version:
            return self.spark.createDataFrame([], "key binary, documents bigint")
        return self.spark.read.parquet(f"{self.folder}/counts-{version}")

    def filters(self) -> DataFrame:
        """``shard`` and ``buckets``, its filter."""
        if not self.version:
            return self.spark.createDataFrame([], "shard int, buckets binary")
        return self.spark.read.parquet(f"{self.folder}/filters-{self.version}")

    def shard(self):
        return F.pmod(F.xxhash64("key"), F.lit(self.shards)).cast("int").alias("shard")

    def add(self, documents: DataFrame) -> None:
        self._change(documents, 1)

    def remove(self, documents: DataFrame) -> None:
        """Take back documents that were added before."""
        self._change(documents, -1)

    def _change(self, documents: DataFrame, sign: int) -> None:
        changes = self.keys_of(documents).select("key", F.lit(sign).cast("bigint").alias("documents"), F.lit(0).cast("bigint").alias("before"))
        known = self.counts().select("key", "documents", F.col("documents").alias("before"))
        counted = known.unionByName(changes).groupBy("key").agg(F.sum("documents").alias("documents"), F.sum("before").alias("before"))
        target = f"{self.folder}/counts-{self.version + 1}"
        counted.where("documents > 0 OR before > 0").write.mode("overwrite").parquet(target)
        current = self.spark.read.parquet(target)
        common, was = F.col("documents") >= self.min_documents, F.col("before") >= self.min_documents
        needed = 1 + current.where(common).count() // KEYS_PER_SHARD
        filters = self.filters()
        if needed > 2 * self.shards:  # the first keys, or many more than there were: deal all of them anew
            self.shards, filters, was = needed, filters.limit(0), F.lit(False)
        moved = current.where(common | was).select(self.shard(), "key", common.alias("common"), was.alias("was"))

        def refresh(held: pd.DataFrame, keys: pd.DataFrame) -> pd.DataFrame:
            digests = as_numbers(keys["key"])
            now, before = keys["common"].to_numpy(bool), keys["was"].to_numpy(bool)
            if len(held):
                old = CuckooFilter(np.frombuffer(bytes(held["buckets"][0]), np.uint16).reshape(-1, SLOTS).copy())
                old.remove(digests[before & ~now])
                fits = old.add(digests[now & ~before])
            else:
                fits = False
            size = int(now.sum())
            while not fits:  # new or full: build it from the exact counts
                old = CuckooFilter.of_size(size)
                fits, size = old.add(digests[now]), 2 * size
            shard = (keys if len(keys) else held)["shard"][0]
            return pd.DataFrame({"shard": [shard], "buckets": [old.buckets.tobytes()]})

        refreshed = filters.groupBy("shard").cogroup(moved.groupBy("shard")).applyInPandas(refresh, "shard int, buckets binary")
        refreshed.write.mode("overwrite").parquet(f"{self.folder}/filters-{self.version + 1}")
        # Written last: a change that breaks off before leaves the index as it was.
        state = self.spark.range(1).select(F.lit(self.version + 1).alias("version"), F.lit(self.shards).alias("shards"))
        state.write.mode("append").parquet(f"{self.folder}/versions")
        self.version += 1

    def common_lines(self, documents: DataFrame) -> DataFrame:
        """``doc_id`` and ``key`` of the documents' lines that many documents of the index hold."""
        extent = self.counts().agg(F.sum("documents"), F.max("documents")).first()
        parts = 1 + ((extent[0] or 0) // self.shards + (extent[1] or 0)) // LINES_PER_PART
        lines = self.keys_of(documents).select(
            self.shard(), F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(parts)).cast("int").alias("part"), "doc_id", "key"
        )
        filters = self.filters().select("shard", F.explode(F.sequence(F.lit(0), F.lit(int(parts) - 1))).alias("part"), "buckets")
        result = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, key binary"

        def probe(rows: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
            if not len(rows) or not len(held):
                return rows[["doc_id", "key"]][:0]
            passed = CuckooFilter(np.frombuffer(bytes(held["buckets"][0]), np.uint16).reshape(-1, SLOTS)).contains(as_numbers(rows["key"]))
            return rows.loc[passed, ["doc_id", "key"]]

        passed = lines.groupBy("shard", "part").cogroup(filters.groupBy("shard", "part")).applyInPandas(probe, result)
        exact = self.counts().where(F.col("documents") >= self.min_documents).select("key")
        return passed.join(exact, "key", "left_semi").select("doc_id", "key")

    def clean(self, documents: DataFrame, keep_first: bool = False) -> DataFrame:
        """Each of ``documents`` as a struct ``row``, with its text cleaned of common lines.

        Next to it stand ``text`` (the kept lines joined by line breaks),
        ``n_lines`` and ``n_dropped``. With ``keep_first`` the document with
        the smallest id keeps a common line, so the content survives once. A
        missing or empty text is one empty line.
        """
        dropped = self.common_lines(documents)
        if keep_first:
            owners = dropped.groupBy("key").agg(F.min("doc_id").alias("owner"))
            dropped = dropped.join(owners, "key").where(~F.col("owner").eqNullSafe(F.col("doc_id")))
        by_document = dropped.groupBy(F.col("doc_id").alias("from_id")).agg(F.collect_set("key").alias("keys"))
        rows = packed(documents, F.col("doc_id"), F.col("text"))
        matched = rows.join(by_document, F.col("from_id").eqNullSafe(F.col("doc_id")), "left")
        cleaned = F.pandas_udf(line_dropper(self.min_length), "text string, n_lines bigint, n_dropped bigint")
        return matched.select("row", cleaned("text", "keys").alias("cleaned")).select("row", "cleaned.*")


def line_dropper(min_length: int):
    """A function that drops the lines whose keys are listed from a series of texts."""

    def drop(texts: pd.Series, keys: pd.Series) -> pd.DataFrame:
        found = []
        for text, common in zip(texts, keys, strict=True):
            lines = kept = (text or "").split("\n")
            if common is not None:
                common = set(map(bytes, common))
                kept = [line for line, key in zip(lines, line_keys(text, min_length), strict=True) if key not in common]
            found.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
        return pd.DataFrame(found, columns=["text", "n_lines", "n_dropped"])

    return drop


def drop_common_lines(documents: DataFrame, min_documents: int = MIN_DOCUMENTS, min_length: int = MIN_LENGTH) -> DataFrame:
    """``documents`` where every line that many of them hold stays in the first one only.

    Documents that lose all their lines go, as each of them stands in another
    document; documents that were empty stay.
    """
    spark = documents.sparkSession
    index = LineIndex(spark, new_work_folder(spark, "lines"), min_documents, min_length)
    index.add(documents)
    cleaned = index.clean(documents, keep_first=True).where("n_dropped < n_lines")
    text = F.when(F.col("n_dropped") == 0, F.col("row.text")).otherwise(F.col("text"))
    return cleaned.select(*[(text if name == "text" else F.col("row").getField(name)).alias(name) for name in documents.columns])
