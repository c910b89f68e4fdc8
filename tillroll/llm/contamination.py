"""Benchmark items inside documents, also where they were edited.

Every item is searched by its rare word sequences. Sequences of a few words
are counted over the whole corpus, and those much more common than others near
them in the item are left out; the rest are seeds, so every item has some all
along, however common its wording. Where a seed stands in a document, the passage around it is aligned
with the item by Smith-Waterman, which allows for changed, added and missing
words. The aligned share of the item decides.

Items are taken in blocks of bounded size. Each task gets the block's words
and reads its documents once; documents never move.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.frames import in_pieces, packed, stored, unpacked
from tillroll.llm.shingles import hash_sequences, hash_words

SEED_WORDS = 3
SEED_STRETCH = 4
COMMON_TIMES = 10
BLOCK_ITEMS = 5000
MIN_SCORE = 0.5
# Fewer aligned words than this prove nothing, unless they are the whole item.
MIN_ALIGNED = 5
MATCH, MISMATCH, GAP = 1.0, 0.5, 0.5
SIDE_BY_SIDE = 2000


class Items:
    """A block of items: their words, and the places of their word sequences."""

    def __init__(self, ids: list, texts: list[str | None]):
        words, bounds = hash_words(texts)
        self.ids = ids
        self.words = [words[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        runs = [hash_sequences(w, min(SEED_WORDS, len(w))) if len(w) else w for w in self.words]
        self.item = np.repeat(np.arange(len(runs)), [len(r) for r in runs])
        self.place = np.concatenate([np.arange(len(r)) for r in runs] or [np.empty(0, np.int64)])
        self.run = np.concatenate(runs or [np.empty(0, np.uint64)])

    def keep_rarest(self, frequency: dict[int, int]) -> None:
        """Drop sequences that are much more common than the rarest one near them in their item."""
        common = np.array([frequency.get(int(run), 0) for run in self.run.view(np.int64)])
        rarest = common.copy()
        for step in range(1, SEED_STRETCH):
            same = self.item[step:] == self.item[:-step]
            near = np.where(same, np.minimum(common[step:], common[:-step]), np.iinfo(np.int64).max)
            rarest[step:] = np.minimum(rarest[step:], near)
            rarest[:-step] = np.minimum(rarest[:-step], near)
        kept = common <= COMMON_TIMES * (1 + rarest)
        order = np.argsort(self.run[kept], kind="stable")
        self.item, self.place, self.run = (x[kept][order] for x in (self.item, self.place, self.run))


def align(item: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """The best local alignment score of ``item`` with each row of ``passages``, as a share of a full match.

    Rows of the score matrix are computed for all passages at once. Gaps along
    a row are resolved by a running maximum.
    """
    slope = GAP * np.arange(passages.shape[1] + 1, dtype=np.float32)
    scores = np.zeros((len(passages), passages.shape[1] + 1), np.float32)
    best = np.zeros(len(passages), np.float32)
    for word in item:
        diagonal = scores[:, :-1] + np.where(passages == word, np.float32(MATCH), np.float32(-MISMATCH))
        scores = np.maximum(scores - np.float32(GAP), 0)
        np.maximum(scores[:, 1:], diagonal, out=scores[:, 1:])
        scores = np.maximum.accumulate(scores + slope, axis=1) - slope
        np.maximum(best, scores.max(axis=1), out=best)
    return best / (MATCH * max(1, len(item)))


def word_sequences(texts: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words, their bounds per text, all sequences of seed size, and the text of each; none crosses texts."""
    words, bounds = hash_words(list(texts))
    runs = hash_sequences(words, SEED_WORDS)
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    return words, bounds, runs, np.where(owner[: len(runs)] == owner[SEED_WORDS - 1 :][: len(runs)], owner[: len(runs)], -1)


def find_places(runs: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Indices of ``runs`` that occur in the sorted array ``wanted``, by way of a small table of hash endings."""
    table = np.zeros(1 << 20, bool)
    table[wanted & np.uint64((1 << 20) - 1)] = True
    likely = np.flatnonzero(table[runs & np.uint64((1 << 20) - 1)])
    at = np.minimum(np.searchsorted(wanted, runs[likely]), len(wanted) - 1)
    return likely[wanted[at] == runs[likely]]


def find_block(documents: DataFrame, items: Items, min_score: float) -> DataFrame:
    wanted = np.unique(items.run)
    kind = documents.schema["doc_id"].dataType.simpleString()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in in_pieces(batches):
            _, _, runs, owner = word_sequences(batch["text"])
            found = find_places(runs, wanted)
            found = found[owner[found] >= 0]
            pairs = np.unique(np.stack((owner[found].astype(np.uint64), runs[found])), axis=1)
            values, documents_with = np.unique(pairs[1], return_counts=True)
            yield pd.DataFrame({"run": values.view(np.int64), "documents": documents_with})

    rows = documents.select("doc_id", "text")
    counted = rows.mapInPandas(count, "run bigint, documents bigint").groupBy("run").agg(F.sum("documents").alias("documents"))
    items.keep_rarest({r["run"]: r["documents"] for r in counted.collect()})  # at most one row per sequence of the block
    seeds = items.run

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in in_pieces(batches):
            words, bounds, runs, owner = word_sequences(batch["text"])
            places = find_places(runs, seeds)
            places = places[owner[places] >= 0]
            low, high = np.searchsorted(seeds, runs[places]), np.searchsorted(seeds, runs[places], "right")
            seed = np.concatenate([np.arange(a, b) for a, b in zip(low, high, strict=True)] or [np.empty(0, np.int64)])
            places = np.repeat(places, high - low)
            # Where the item would begin if nothing was added or removed before the seed.
            hits = pd.DataFrame({"item": items.item[seed], "text": owner[places], "start": places - items.place[seed]})
            found = []
            for item, of_item in hits.groupby("item"):
                size = len(items.words[item])
                # Starts that fall into one slot of half the item's length share a passage, which reaches beyond it.
                slot = max(1, size // 2)
                cut = of_item.assign(start=of_item["start"] // slot * slot).drop_duplicates()
                for begin in range(0, len(cut), SIDE_BY_SIDE):
                    part = cut.iloc[begin : begin + SIDE_BY_SIDE]
                    text = part["text"].to_numpy()
                    at = part["start"].to_numpy()[:, None] + np.arange(-slot, size + 2 * slot)
                    inside = (at >= bounds[text][:, None]) & (at < bounds[text + 1][:, None])
                    passages = np.where(inside, words[at.clip(0, len(words) - 1)], np.uint64(0))
                    scores = align(items.words[item], passages)
                    good = (scores >= min_score) & (scores * size >= min(size, MIN_ALIGNED))
                    first = np.maximum(part["start"].to_numpy() - bounds[text], 0)
                    found += zip(text[good], [item] * good.sum(), scores[good], first[good], strict=True)
            best = pd.DataFrame(found, columns=["text", "item", "score", "near_word"]).astype({"score": float, "near_word": "int64"})
            best = best.sort_values("score", ascending=False, kind="stable").drop_duplicates(["text", "item"])
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"].iloc[best["text"].astype(int)].to_numpy(),
                    "item_id": [items.ids[i] for i in best["item"]],
                    "score": best["score"].to_numpy(),
                    "near_word": best["near_word"].to_numpy(),
                }
            )

    return rows.mapInPandas(search, f"doc_id {kind}, item_id bigint, score double, near_word bigint")


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, min_score: float = MIN_SCORE, block_items: int = BLOCK_ITEMS
) -> DataFrame:
    """Pairs of documents and the ``benchmark`` items (``item_id``, ``text``) they hold.

    ``score`` is the share of the item that aligns with the best passage, and
    ``near_word`` about where in the document it begins. Missing and empty
    texts match nothing. Repeated rows of a document give repeated pairs.
    """
    items = benchmark.where("text IS NOT NULL").select(F.col("item_id").cast("bigint"), "text")
    blocks = 1 + items.count() // block_items
    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).distinct().collect()
        held = Items([r["item_id"] for r in rows], [r["text"] for r in rows])
        if len(held.run):
            found.append(find_block(documents, held, min_score))
    if not found:
        kind = documents.schema["doc_id"].dataType.simpleString()
        return documents.sparkSession.createDataFrame([], f"doc_id {kind}, item_id bigint, score double, near_word bigint")
    return reduce(DataFrame.union, found)


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``documents`` without those that hold a benchmark item."""
    found = stored(find_contamination(documents, benchmark, **options).select(F.col("doc_id").alias("found_id")).distinct(), "contaminated")
    rows = packed(documents, F.col("doc_id"))
    return unpacked(rows.join(found, F.col("found_id").eqNullSafe(F.col("doc_id")), "left_anti"), documents.columns)
