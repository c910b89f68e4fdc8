"""A join of documents with similar word sequences.

Documents are compared by their sets of shingles (runs of words). Jaccard
distance is a metric, but almost all pairs of a corpus are at distance 1, where
no pivot tells them apart. So the join first finds regions of documents that
may be close, and then works with pivots inside each region.

* Regions. Min-hashes of a set are cut into bands; sets that agree on a band are
  in one region. There are so many bands that a pair at the similarity asked
  for shares none with a chance of one in a million million.
* Pivots across tasks. A region is dealt out in chunks that fit a task, each
  with a copy of the region's pivot. By the triangle inequality, only sets in a
  window of distances from the pivot can still have links between chunks. These
  are compared block by block.
* Pivots within a task. A chunk is cut into Voronoi cells around pivots of its
  own. A set within reach of another cell lies in a window behind the border and
  is copied there; cells are joined in the same way.

Equal sets count once throughout, however many documents have them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.frames import in_pieces, packed, stored, unpacked
from tillroll.llm.shingles import BASE, mix, shingle_sets
from tillroll.operators.links import connected

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
BAND_ROWS = 8
MISSED = 1e-12
TASK_SHINGLES = 4_000_000
CELL = 64
PIVOTS = 8


def band_shape(percent: int) -> tuple[int, int]:
    """How many bands there are, and how many min-hashes each has.

    Two sets agree on a min-hash with a probability of their similarity. Long
    bands keep distant sets apart; lower similarities need shorter ones.
    """
    if percent >= 100:
        return 1, BAND_ROWS
    rows = min(BAND_ROWS, max(1, int(np.log(0.15) / np.log(percent / 100))))
    return int(np.ceil(np.log(MISSED) / np.log1p(-((percent / 100) ** rows)))), rows


def band_signatures(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """The signatures of every band (rows) of every set (columns); no set may be empty."""
    bands, rows = band_shape(percent)
    # A factor alone would leave a shingle of 0 the smallest in every hash; the offset makes each hash its own order.
    random = np.random.default_rng(3)
    factors = random.integers(0, 1 << 31, (bands, rows), np.uint32) * np.uint32(2) + np.uint32(1)
    offsets = random.integers(0, 1 << 32, (bands, rows), np.uint32)
    shingles = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    begins = np.cumsum([0] + [len(s) for s in sets[:-1]])
    found, hashes = np.empty((bands, len(sets)), np.uint64), np.empty_like(shingles)
    for band in range(bands):
        signature = np.full(len(sets), band, np.uint64)
        for factor, offset in zip(factors[band], offsets[band], strict=True):
            np.multiply(shingles, factor, out=hashes)
            np.add(hashes, offset, out=hashes)
            signature = signature * np.uint64(BASE) + mix(np.minimum.reduceat(hashes, begins).astype(np.uint64))
        found[band] = mix(signature)
    return found


def band_rows(names: np.ndarray, bands: np.ndarray) -> pd.DataFrame:
    """What a piece of the corpus says about its bands, given ``names`` of distinct sets and their signatures.

    Per signature there is one row with the smallest set that has it, so a large
    group of near copies sends few rows on. Rows that are ``linked`` connect the
    piece's own sets: each to the smallest set it agrees with on any band, and
    that one to the smallest sets of the other bands.
    """
    order = np.argsort(names)
    names, count = names[order], len(bands)
    values, place, back = np.unique(bands[:, order].T.ravel(), return_index=True, return_inverse=True)
    smallest = place // count
    firsts = smallest[back].reshape(len(names), count)
    parents = np.repeat(firsts.min(axis=1), count + 1)
    a, b = np.divmod(np.unique(parents * len(names) + np.column_stack((np.arange(len(names)), firsts)).ravel()), len(names))
    a, b = a[a != b], b[a != b]
    return pd.DataFrame(
        {
            "linked": np.repeat([False, True], [len(values), len(a)]),
            "key": np.concatenate((values.view(np.int64), names[a])),
            "set_id": np.concatenate((names[smallest], names[b])),
        }
    )


def set_id(shingles: np.ndarray) -> int | None:
    """A 64-bit name for a set; None for the empty set."""
    return int(mix(np.add.reduce(mix(shingles), keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0]) if len(shingles) else None


class Region:
    """The sets of one region, and which of them are known to be connected."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent = percent
        self.sizes = np.array([len(s) for s in sets])
        self.labels = np.arange(len(sets))
        self.bounds = np.concatenate(([0], np.cumsum(self.sizes)))
        # Every shingle's number, and the sets that hold each shingle one after the other.
        joined = np.concatenate(sets)
        order = np.argsort(joined)
        self.holders = np.repeat(self.labels.astype(np.int32), self.sizes)[order]
        joined = joined[order]
        first = np.concatenate(([True], joined[1:] != joined[:-1]))
        del joined
        self.numbers = np.empty(len(order), np.int32)
        self.numbers[order] = np.cumsum(first, dtype=np.int32) - 1
        self.begins = np.flatnonzero(first)
        self.held = np.diff(self.begins, append=len(order))

    def shared(self, pivot: int) -> np.ndarray:
        """How many shingles each set of the region has in common with the pivot."""
        own = self.numbers[self.bounds[pivot] : self.bounds[pivot + 1]]
        counts = self.held[own]
        places = np.arange(counts.sum()) + np.repeat(self.begins[own] - np.cumsum(counts) + counts, counts)
        return np.bincount(self.holders[places], minlength=len(self.sizes))

    def distances(self, pivot: int, members: np.ndarray) -> np.ndarray:
        """Jaccard distances to the pivot; members that are similar to it get its label."""
        common = self.shared(pivot)[members]
        union = self.sizes[members] + self.sizes[pivot] - common
        linked = self.labels[members[100 * common >= self.percent * union]]
        if len(linked):
            self.labels[np.isin(self.labels, linked)] = min(linked.min(), self.labels[pivot])
        return 1 - common / union

    def join(self, members: np.ndarray) -> None:
        """Connect all similar pairs among ``members``."""
        if len(members) > CELL:
            pivots = members[:: -(-len(members) // PIVOTS)]
            far = np.stack([self.distances(pivot, members) for pivot in pivots])
            reach = 2 * (1 - self.percent / 100) + 1e-9
            cells = [members[near] for near in far <= far.min(axis=0) + reach]
            if max(map(len, cells)) <= 0.7 * len(members):
                for cell in cells:
                    self.join(cell)
                return
        # Links between two components show from either side, so the largest need not be searched.
        unsearched = members
        while True:
            names, counts = np.unique(self.labels[members], return_counts=True)
            waiting = unsearched[self.labels[unsearched] != names[counts.argmax()]]
            if not len(waiting):
                return
            self.distances(waiting[0], members)
            unsearched = unsearched[unsearched != waiting[0]]


def join_chunks(percent: int):
    """A function that connects the sets of one chunk of a region.

    Each set gets the smallest set it is connected to there, its distance to
    the region's pivot, and whether the chunk connects it to the pivot.
    """

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("set_id").sort_values("set_id", ignore_index=True)
        region = Region([np.frombuffer(bytes(s), np.uint64) for s in rows["shingles"]], percent)
        region.join(np.arange(len(rows)))
        names = rows["set_id"].to_numpy()
        found = pd.DataFrame({"region": rows["region"], "set_id": names, "root": names[region.labels], "away": 0.0, "apart": False})
        at = np.flatnonzero(names == rows["pivot"][0])
        if len(at):
            common = region.shared(at[0])
            found["away"] = 1 - common / (region.sizes + region.sizes[at[0]] - common)
            found["apart"] = region.labels != region.labels[at[0]]
        return found

    return join


def linked_sets(found: DataFrame) -> DataFrame:
    return found.where("root != set_id").select(F.col("root").alias("a"), F.col("set_id").alias("b"))


def join_regions(rows: DataFrame, members: DataFrame, words: int, percent: int, task_shingles: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all similar sets of every region.

    ``members`` has one row per set: ``region``, ``set_id``, ``shown_id`` (a
    document with that set) and ``n_shingles``.
    """

    def unfold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in in_pieces(batches):
            sets = shingle_sets(list(batch["text"]), words)
            # Where an id is repeated, only the text with the wanted set counts.
            right = [set_id(s) == wanted for s, wanted in zip(sets, batch["set_id"], strict=True)]
            yield batch.drop(columns="text").assign(shingles=[s.tobytes() for s in sets])[right]

    def compared(placed: DataFrame) -> DataFrame:
        return (
            rows.join(placed.hint("merge"), F.col("shown_id") == F.col("doc_id"))  # both sides grow with the corpus
            .select("region", "block", "chunk", "pivot", "set_id", "text")
            .mapInPandas(unfold, "region bigint, block int, chunk int, pivot bigint, set_id bigint, shingles binary")
            .groupBy("region", "block", "chunk")
            .applyInPandas(join_chunks(percent), "region bigint, set_id bigint, root bigint, away double, apart boolean")
        )

    def dealt(count: str):
        return F.pmod(F.xxhash64("set_id"), F.col(count)).cast("int")

    def numbers(count: str):
        return F.sequence(F.lit(0), (F.col(count) - 1).cast("int"))

    def tasks(shingles):
        return F.ceil(F.sum(shingles) / task_shingles)

    extents = members.groupBy(F.col("region").alias("of")).agg(F.min("set_id").alias("pivot"), tasks(F.col("n_shingles")).alias("chunks"))
    spread = members.join(extents, F.col("of") == F.col("region")).withColumn("block", F.lit(0))
    chunk = F.when(F.col("set_id") == F.col("pivot"), numbers("chunks")).otherwise(F.array(dealt("chunks")))
    first = stored(compared(spread.withColumn("chunk", F.explode(chunk))), "joined-chunks")

    # What is apart from the pivot may have links to other chunks, and so may all that is not too near the pivot.
    several = spread.where("chunks > 1 AND set_id != pivot").select(F.col("set_id").alias("member"), "shown_id", "n_shingles")
    nearest = first.where("apart").groupBy(F.col("region").alias("of")).agg((F.min("away") - (1 - percent / 100) - 1e-9).alias("window"))
    left = stored(
        first.join(several, F.col("member") == F.col("set_id"))
        .join(nearest, F.col("of") == F.col("region"))
        .where("away >= window")
        .select("region", "set_id", "shown_id", "n_shingles", "apart"),
        "links-left",
    )
    found = first.select("root", "set_id")
    if left.isEmpty():
        return linked_sets(found)
    sizes = left.groupBy(F.col("region").alias("of")).agg(
        tasks(F.col("n_shingles")).alias("chunks"), tasks(F.when(F.col("apart"), F.col("n_shingles"))).alias("blocks")
    )
    left = left.join(sizes, F.col("of") == F.col("region")).withColumn("pivot", F.lit(None).cast("bigint"))
    everywhere = left.withColumn("chunk", dealt("chunks")).withColumn("block", F.explode(numbers("blocks")))
    asking = left.where("apart").withColumn("block", dealt("blocks")).withColumn("chunk", F.explode(numbers("chunks")))
    second = compared(everywhere.unionByName(asking))
    return linked_sets(found.union(second.select("root", "set_id")))


def near_duplicates(
    documents: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT, task_shingles: int = TASK_SHINGLES
) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    Two documents are linked when their sets of ``words``-word shingles share
    at least ``percent`` percent of their union; a component is what links
    connect, named by its smallest id. Texts with fewer words count as one
    shingle. Missing texts and texts without words are linked with nothing.
    ``task_shingles`` is about how many shingles one task compares at a time;
    results do not depend on it.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    rows = documents.select("doc_id", "text")

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in in_pieces(batches):
            sets = shingle_sets(list(batch["text"]), words)
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(s) for s in sets],
                    "set_id": pd.array([set_id(s) for s in sets], "Int64"),
                }
            )

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in in_pieces(batches):
            sets = {set_id(s): s for s in shingle_sets(list(batch["text"]), words) if len(s)}
            if sets:
                yield band_rows(np.array(list(sets), np.int64), band_signatures(list(sets.values()), percent))

    sets = stored(rows.mapInPandas(describe, f"doc_id {kind}, n_shingles bigint, set_id bigint"), "shingle-sets")
    agreeing = stored(rows.mapInPandas(cut, "linked boolean, key bigint, set_id bigint"), "bands")
    in_band = Window.partitionBy("key").orderBy("set_id")
    between = agreeing.where("NOT linked").select(F.first("set_id").over(in_band).alias("a"), F.col("set_id").alias("b"))
    within = agreeing.where("linked").select(F.col("key").alias("a"), F.col("set_id").alias("b"))
    regions = connected(between.union(within))

    members = stored(
        sets.join(regions, F.col("node") == F.col("set_id"))
        .groupBy("set_id")
        .agg(F.min("doc_id").alias("shown_id"), F.first("root").alias("region"), F.first("n_shingles").alias("n_shingles")),
        "region-members",
    )
    joined = connected(join_regions(rows, members, words, percent, task_shingles)).select(F.col("node").alias("joined_id"), "root")
    placed = stored(
        sets.join(joined, F.col("joined_id") == F.col("set_id"), "left").select(
            "doc_id", "n_shingles", F.coalesce("root", "set_id").alias("root")
        ),
        "near-duplicates",
    )
    smallest = placed.where("root IS NOT NULL").groupBy(F.col("root").alias("of_root")).agg(F.min("doc_id").alias("smallest"))
    return placed.join(smallest, F.col("of_root") == F.col("root"), "left").select(
        "doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id")
    )


def keep_one_of_each(documents: DataFrame, **options) -> DataFrame:
    """One row of ``documents`` for every component, that with the smallest id; the others go.

    Rows are told apart by a key made here, so repeated and missing ids are no
    obstacle. The rows are stored with it, as it would differ when made again.
    """
    rows = stored(packed(documents, F.monotonically_increasing_id().alias("row_key")), "keyed-documents")
    found = near_duplicates(rows.select(F.col("row_key").alias("doc_id"), F.col("row.text").alias("text")), **options)
    placed = found.select(F.col("doc_id").alias("extra_key"), "component_id").join(
        rows.select("row_key", F.col("row.doc_id").alias("doc_id")), F.col("row_key") == F.col("extra_key")
    )
    first = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "extra_key"))["extra_key"]
    kept = placed.groupBy("component_id").agg(first.alias("kept_key")).select("kept_key")
    extra = found.select(F.col("doc_id").alias("extra_key")).join(kept, F.col("kept_key") == F.col("extra_key"), "left_anti")
    return unpacked(rows.join(extra, F.col("extra_key") == F.col("row_key"), "left_anti"), documents.columns)
