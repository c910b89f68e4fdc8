"""Near-duplicates by fingerprint, through vantage-point trees.

A document's fingerprint has 64 bits. Each bit is the majority vote of the
hashes of its word runs, so documents that share most runs differ in few bits.

All pairs within ``max_bits`` differing bits are found exactly. Such a pair
differs in at most half as many bits in one half of its fingerprints, so there
is a tree for each half, and each tree only needs to find pairs that near in
its own half. A node of a tree sends a fingerprint inwards or outwards by its
distance to a vantage point. By the triangle inequality, two near fingerprints
on different sides of the border both lie close to it, and those just outside
are handed to the inner side as well. The upper levels are built from a bounded
sample and spread the fingerprints over shards; every task grows its shard's
part of the tree further and compares what is left in its leaves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.frames import in_pieces, stored
from tillroll.operators.links import connected

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
# About how many fingerprints the upper levels are built from at most, how many
# a shard should hold, and how many of the sample a border needs at least.
SAMPLE = 200_000
SHARD = 4_000
LEAST_SAMPLE = 16
# How many fingerprints are compared with one another at the end, and how many
# are tried as vantage points.
LEAF = 512
CANDIDATES = 8
DEEPEST = 1 << 62
# How many fingerprints are dealt to shards at a time.
GATHERED = 1 << 18


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of ``text``; 0 if it has no word.

    A bit is set if it is set in over half of the hashes of all runs of
    ``words`` words, repeated runs included. A text with fewer words is one run.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(word) + 1 for word in found]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = ends[words - 1 :] if len(found) >= words else ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts.tolist(), last.tolist(), strict=False)], ">u8")
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        votes += np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), "big")


def fingerprints(documents: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """Per document: ``doc_id`` and its ``fingerprint`` as a signed 64-bit number."""
    kind = documents.schema["doc_id"].dataType.simpleString()

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in in_pieces(batches):
            found = np.array([fingerprint(text, words) for text in batch["text"]], np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fingerprint": found.view(np.int64)})

    return documents.select("doc_id", "text").mapInPandas(describe, f"doc_id {kind}, fingerprint bigint")


def away(prints: np.ndarray, point: np.uint64, mask: np.uint64) -> np.ndarray:
    """In how many bits of ``mask`` the fingerprints differ from ``point``."""
    return np.bitwise_count((prints ^ point) & mask)


@dataclass
class Vantage:
    """A border around a point: those within ``radius`` lie inside."""

    point: np.uint64
    radius: int

    def sides(self, prints: np.ndarray, mask: np.uint64, reach: int) -> tuple[np.ndarray, np.ndarray]:
        """Who goes inwards and who outwards; those up to ``reach`` beyond the border go both ways."""
        distance = away(prints, self.point, mask)
        return distance <= self.radius + reach, distance > self.radius


def choose_vantage(prints: np.ndarray, mask: np.uint64, reach: int) -> Vantage | None:
    """The border that leaves the fewest pairs to compare on its two sides; None if no border saves a tenth."""
    best, least = None, 0.9 * len(prints) ** 2
    for point in prints[:: -(-len(prints) // CANDIDATES)]:
        within = np.cumsum(np.bincount(away(prints, point, mask), minlength=65 + reach))
        work = within[reach:].astype(float) ** 2 + (len(prints) - within[: len(within) - reach].astype(float)) ** 2
        if work.min() < least:
            best, least = Vantage(point, int(work.argmin())), work.min()
    return best


class Tree:
    """The upper levels of one tree: a border for every node with over ``least`` of the sample.

    The children of node ``n`` are ``2 * n`` and ``2 * n + 1``.
    """

    def __init__(self, sample: np.ndarray, mask: int, reach: int, least: float):
        self.mask, self.reach = np.uint64(mask), reach
        self.nodes: dict[int, Vantage] = {}
        waiting = [(1, sample)]
        while waiting:
            node, prints = waiting.pop()
            border = choose_vantage(prints, self.mask, reach) if len(prints) > least and node < DEEPEST else None
            if border:
                self.nodes[node] = border
                inner, outer = border.sides(prints, self.mask, reach)
                waiting += [(2 * node, prints[inner]), (2 * node + 1, prints[outer])]

    def shards(self, prints: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Every shard that some of ``prints`` belong to, with those."""
        waiting = [(1, prints)]
        while waiting:
            node, here = waiting.pop()
            border = self.nodes.get(node)
            if not len(here):
                continue
            if border is None:
                yield node, here
                continue
            inner, outer = border.sides(here, self.mask, self.reach)
            waiting += [(2 * node, here[inner]), (2 * node + 1, here[outer])]


class Shard:
    """Distinct fingerprints of one shard, and which of them links connect."""

    def __init__(self, prints: np.ndarray, max_bits: int):
        self.prints, self.max_bits = prints, max_bits
        self.parents = np.arange(len(prints))

    def root(self, member: int) -> int:
        while self.parents[member] != member:
            self.parents[member] = self.parents[self.parents[member]]
            member = self.parents[member]
        return int(member)

    def link(self, ones: np.ndarray, others: np.ndarray) -> None:
        for one, other in zip(ones.tolist(), others.tolist(), strict=True):
            a, b = self.root(one), self.root(other)
            self.parents[max(a, b)] = min(a, b)

    def compare(self, ones: np.ndarray, others: np.ndarray) -> None:
        """Link every near pair between two lists of members, in blocks of bounded size."""
        for at in range(0, len(ones), LEAF):
            block = ones[at : at + LEAF]
            for to in range(0, len(others), 8 * LEAF):
                part = others[to : to + 8 * LEAF]
                near = np.bitwise_count(self.prints[block][:, None] ^ self.prints[part]) <= self.max_bits
                # Each column needs one link only to each component that it meets; most have none.
                a, b = np.nonzero(near & (block[:, None] != part))
                self.link(block[a], part[b])

    def search(self, members: np.ndarray, mask: np.uint64, reach: int) -> None:
        """Connect all members that lie within ``reach`` of each other under ``mask`` and are near on the whole."""
        waiting = [members]
        while waiting:
            members = waiting.pop()
            if len(members) <= LEAF:
                self.compare(members, members)
                continue
            border = choose_vantage(self.prints[members], mask, reach)
            if border:
                waiting += [members[side] for side in border.sides(self.prints[members], mask, reach)]
            else:
                self.search_crowd(members)

    def search_crowd(self, members: np.ndarray) -> None:
        """Connect members that no border tells apart, ball by ball.

        All members near one point are connected through it and need no
        comparison with each other. By the triangle inequality, only members
        within twice the limit can be near one of the ball's.
        """
        while len(members):
            distance = away(self.prints[members], self.prints[members[0]], np.uint64(2**64 - 1))
            ball = members[distance <= self.max_bits]
            self.link(ball, np.full(len(ball), members[0]))
            members, distance = members[distance > self.max_bits], distance[distance > self.max_bits]
            self.compare(ball, members[distance <= 2 * self.max_bits])

    def roots(self) -> np.ndarray:
        return self.prints[[self.root(member) for member in range(len(self.prints))]]


def halves(max_bits: int) -> list[tuple[int, int]]:
    """The bits that each tree looks at, and how far apart near fingerprints can be in one of them."""
    return [(0xFFFFFFFF << shift, max_bits // 2) for shift in (0, 32)]


def gathered(batches: Iterator[pd.DataFrame]) -> Iterator[np.ndarray]:
    """The fingerprints of ``batches`` in arrays of about ``GATHERED``, the last one smaller."""
    waiting: list[np.ndarray] = []
    for batch in batches:
        waiting.append(batch["fingerprint"].to_numpy(np.int64).view(np.uint64))
        if sum(map(len, waiting)) >= GATHERED:
            yield np.concatenate(waiting)
            waiting = []
    if sum(map(len, waiting)):
        yield np.concatenate(waiting)


def near_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS, sample: int = SAMPLE, shard: int = SHARD) -> DataFrame:
    """Links (``a``, ``b``) that connect all pairs of distinct fingerprints within ``max_bits`` differing bits.

    ``prints`` has one row per distinct ``fingerprint``. At most about
    ``sample`` of them, chosen by hash, decide on the upper levels, which aim at
    ``shard`` fingerprints in each shard; results do not depend on either. Pairs
    that other links connect are not listed themselves.
    """
    share = min(1.0, sample / max(1, prints.count()))
    chosen = prints.select("fingerprint").where(F.pmod(F.xxhash64("fingerprint"), F.lit(1 << 40)) < int(share * (1 << 40)))
    seen = np.sort(chosen.toPandas()["fingerprint"].to_numpy(np.int64)).view(np.uint64)
    seen = np.random.default_rng(1).permutation(seen)
    trees = [Tree(seen, mask, reach, max(LEAST_SAMPLE, shard * share)) for mask, reach in halves(max_bits)]

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Many at a time, as each walk through a tree visits every node.
        for found in gathered(batches):
            for number, tree in enumerate(trees):
                shards, parts = zip(*tree.shards(found), strict=True)
                numbers = np.repeat(np.array(shards, np.int64), list(map(len, parts)))
                yield pd.DataFrame({"tree": number, "shard": numbers, "fingerprint": np.concatenate(parts).view(np.int64)})

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        tree = trees[rows["tree"].iloc[0]]
        shard = Shard(rows["fingerprint"].to_numpy(np.int64).view(np.uint64), max_bits)
        shard.search(np.arange(len(rows)), tree.mask, tree.reach)
        found = pd.DataFrame({"a": shard.prints.view(np.int64), "b": shard.roots().view(np.int64)})
        return found[found["a"] != found["b"]]

    dealt = prints.select("fingerprint").mapInPandas(deal, "tree int, shard bigint, fingerprint bigint")
    return dealt.groupBy("tree", "shard").applyInPandas(join, "a bigint, b bigint").distinct()


def fingerprint_groups(documents: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Per document: ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``.

    Documents are linked when their fingerprints differ in at most ``max_bits``
    bits; a component is what links connect, named by its smallest id. Copies
    share one fingerprint and are searched once. Texts without words, missing
    ones included, have fingerprint 0 and are linked like any other. An empty
    table gives an empty table, and other columns are not looked at.
    """
    rows = stored(fingerprints(documents, words), "fingerprints")
    distinct = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest")), "distinct-fingerprints")
    links = near_fingerprints(distinct, max_bits)
    # The components are found on hashes of the fingerprints, whose order is random; no two share one.
    roots = connected(links.select(F.xxhash64("a").alias("a"), F.xxhash64("b").alias("b")))
    placed = distinct.join(roots, F.col("node") == F.xxhash64("fingerprint"), "left").select(
        F.col("fingerprint").alias("print"), "smallest", F.coalesce("root", F.xxhash64("fingerprint")).alias("group")
    )
    named = placed.groupBy(F.col("group").alias("of_group")).agg(F.min("smallest").alias("component_id"))
    components = placed.join(named, F.col("of_group") == F.col("group")).select("print", "component_id")
    return rows.join(components, F.col("print") == F.col("fingerprint")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.coalesce("component_id", "doc_id").alias("component_id")
    )
