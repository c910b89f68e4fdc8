"""How differently sources use words, and which words set each one apart.

Words are counted without splitting texts into strings. Every task points at
the start of each word in the text buffers it was handed, sorts the pointers by
the words they point at with a multikey quicksort, eight letters at a time, and
reads the counts off runs of equal words. Spark adds up the counts of all tasks.

All further arithmetic is on whole numbers, so results do not depend on order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.frames import stored

MIN_DOCUMENTS = 10
TOP_TERMS = 10
# Shares are whole parts of this; each term is taken to occur this often more.
WHOLE = 1_000_000_000
PRIOR = 2
# Texts are gathered up to about this many bytes before their words are sorted.
SLICE_BYTES = 1 << 24
# Shares of terms in sources that are compared at a time.
SLICE_SHARES = 1 << 18

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
LETTER = (np.arange(256) >= 128) | ((LOWER >= ord("a")) & (LOWER <= ord("z")))
FIRST_BYTES = np.array([(1 << 64) - (1 << 8 * (8 - k)) for k in range(9)], np.uint64)
GROUP = ["lang", "source"]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, one after the other, and where each begins (one bound more than texts)."""
    texts = texts.cast(pa.large_binary())
    _, bounds, data = texts.buffers()
    bounds = np.frombuffer(bounds, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    return np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def find_words(letters: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of every text begin and end."""
    inside = np.concatenate(([False], letters, [False]))
    begins, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    cuts = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(letters))]
    begins[cuts] = letters[cuts]  # a text never continues the last word of the one before
    ends[cuts - 1] = letters[cuts - 1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def next_letters(data: np.ndarray, at: np.ndarray, left: np.ndarray) -> np.ndarray:
    """The next eight letters of each word as one number, with zeros after its end; ``data`` has eight bytes to spare."""
    windows = np.ndarray(len(data) - 7, ">u8", data, strides=(1,))
    return windows[at].astype(np.uint64) & FIRST_BYTES[np.minimum(left, 8)]


def sort_pointers(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pointers in the order of their words, and which of them is the first of a run of equal words.

    A multikey quicksort: pointers are sorted by the letters at one depth, and
    only those in runs of equal letters go on to the next. Equal words keep
    their order.
    """
    order = np.arange(len(begins))
    first = np.zeros(len(begins), bool)
    first[:1] = True
    depth, active = 0, np.arange(len(begins))
    while len(active):
        pointers = order[active]
        letters = next_letters(data, begins[pointers] + depth, ends[pointers] - begins[pointers] - depth)
        runs = np.cumsum(first[active])
        by = np.lexsort((letters, runs)) if depth else np.argsort(letters, kind="stable")
        order[active], letters = pointers[by], letters[by]
        first[active[1:]] |= letters[1:] != letters[:-1]
        depth += 8
        # Words that end here are sorted; so are words that are alone in their run.
        alone = first & np.append(first[1:], True)
        active = active[(letters & np.uint64(255) != 0) & ~alone[active]]
    return order, first


def count_slice(rows: pa.Table) -> pa.RecordBatch:
    """Per group and word of some documents: occurrences and documents, and a row without a word for each group."""
    rows = rows.sort_by([(name, "ascending") for name in GROUP]).combine_chunks()
    langs, sources, texts = (rows[name].chunk(0) for name in (*GROUP, "text"))
    data, bounds = text_bytes(texts)
    begins, ends = find_words(LETTER[data], bounds)
    data = LOWER[np.append(data, np.zeros(8, np.uint8))]
    order, first = sort_pointers(data, begins, ends)

    documents = np.searchsorted(bounds, begins, "right")[order] - 1
    changed = np.ones(len(rows), bool)
    for column in (langs, sources):
        changed[1:] &= pc.equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
    changed[1:] = ~changed[1:]
    groups = np.cumsum(changed) - 1
    # Documents stand in the order of their groups, so within a run of equal words each group's are together.
    cut = first.copy()
    cut[1:] |= groups[documents][1:] != groups[documents][:-1]
    new_document = cut.copy()
    new_document[1:] |= documents[1:] != documents[:-1]
    at = np.flatnonzero(cut)
    words = [data[begins[i] : ends[i]].tobytes() for i in order[first].tolist()]
    shown = pa.array(np.concatenate((documents[at], np.flatnonzero(changed))))
    none = np.zeros(int(changed.sum()), np.int64)
    terms = pa.array(words, pa.binary()).take(pa.array(np.cumsum(first)[at] - 1)).cast(pa.string())
    return pa.RecordBatch.from_pydict(
        {
            "lang": langs.take(shown),
            "source": sources.take(shown),
            "term": pa.concat_arrays([terms, pa.nulls(len(none), pa.string())]),
            "n": np.concatenate((np.diff(at, append=len(order)), none)),
            "documents": np.concatenate((np.add.reduceat(new_document, at, dtype=np.int64) if len(at) else at, none)),
        }
    )


def count_terms(documents: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Per ``lang``, ``source`` and ``term``: occurrences ``n`` there and ``lang_n`` in the language.

    Only terms that ``min_documents`` documents of the language hold are
    returned. A term is a run of letters and of characters beyond ASCII, with A-Z
    lower-cased. Missing languages, sources and texts count as empty. Every
    group also has a row without a term, so that it shows even if it has none.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            waiting.append(batch)
            size += batch.nbytes
            if size >= SLICE_BYTES:
                yield count_slice(pa.Table.from_batches(waiting))
                waiting, size = [], 0
        if sum(map(len, waiting)):
            yield count_slice(pa.Table.from_batches(waiting))

    rows = documents.select(*[F.coalesce(F.col(name), F.lit("")).alias(name) for name in (*GROUP, "text")])
    counted = rows.mapInArrow(count, "lang string, source string, term string, n bigint, documents bigint")
    # Most words are rare. One shuffle brings all counts of a word together, and the rare ones end there.
    sums = counted.repartition("lang", "term").groupBy(*GROUP, "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    in_lang = Window.partitionBy("lang", "term")
    sums = sums.withColumn("lang_n", F.sum("n").over(in_lang)).withColumn("held", F.sum("documents").over(in_lang))
    return sums.where((F.col("held") >= min_documents) | F.col("term").isNull()).select(*GROUP, "term", "n", "lang_n")


def share(count: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term in whole parts of ``WHOLE``, at least 1."""
    parts = (count + PRIOR).cast("decimal(20,0)") * F.lit(WHOLE)
    return F.call_function("div", parts, F.greatest(total + PRIOR * terms, F.lit(1)).cast("decimal(20,0)")) + 1


def gap(p: Column, q: Column) -> Column:
    """How far two shares lie apart: the square of their difference over their sum, rounded down."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def slice_gaps(cells: pd.DataFrame, groups: pd.DataFrame) -> pd.DataFrame:
    """For some terms of a language, the sum of their gaps between each two of its sources."""
    terms, names = pd.factorize(cells["term"])
    places = pd.Series(range(len(groups)), index=groups["source"])
    # A source that lacks a term has its least share there.
    shares = np.repeat(groups["least"].to_numpy(np.int64)[:, None], len(names), axis=1)
    shares[places[cells["source"]].to_numpy(), terms] = cells["p"]
    sums = np.stack([((shares - own) ** 2 // (shares + own)).sum(axis=1) for own in shares])
    one, other = np.nonzero(~np.eye(len(groups), dtype=bool))
    sources = groups["source"].to_numpy(object)
    return pd.DataFrame({"lang": groups["lang"].iloc[:1].repeat(len(one)).to_numpy(), "source": sources[one], "item": sources[other], "value": sums[one, other]})


def source_gaps(cells: DataFrame, groups: DataFrame) -> DataFrame:
    """Per ``lang``, ``source`` and other source ``item``: the ``value`` of all gaps between them, over all terms.

    The terms of a language are dealt out in slices, which hold a bounded
    number of shares each and are compared on their own.
    """
    shares = groups.groupBy("lang").agg((F.count(F.lit(1)) * F.first("terms")).alias("shares")).agg(F.max("shares")).first()[0] or 0
    slices = -(-shares // SLICE_SHARES) or 1
    dealt = cells.select("lang", F.pmod(F.xxhash64("term"), F.lit(slices)).alias("slice"), "source", "term", "p")
    numbers = F.sequence(F.lit(0).cast("bigint"), F.lit(slices - 1).cast("bigint"))
    everywhere = groups.select("lang", F.explode(numbers).alias("slice"), "source", "least")
    by_slice = dealt.groupBy("lang", "slice").cogroup(everywhere.groupBy("lang", "slice"))
    gaps = by_slice.applyInPandas(slice_gaps, "lang string, source string, item string, value bigint")
    return gaps.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def audit_sources(documents: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """Per ``lang`` and ``source``: how far each other source lies from it, and the terms that set it apart.

    Rows of part ``pair`` name another source of the language as ``item``;
    those of part ``term`` name one of the ``top`` terms that the source uses
    more than its language does. ``value`` is the gap and ``rank`` its place,
    from 1 for the largest. Terms count if at least ``min_documents`` documents
    of the language hold them. A source without words still has its rows for
    the other sources, an empty table gives an empty table, and repeated rows
    are documents of their own. Other columns are not looked at.
    """
    counts = stored(count_terms(documents, min_documents), "term-counts")
    cells = counts.where("term IS NOT NULL")

    languages = cells.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count_distinct("term").alias("terms"))
    totals = cells.groupBy(*GROUP).agg(F.sum("n").alias("total"))
    groups = counts.where("term IS NULL").select(*GROUP).join(totals, GROUP, "left").join(languages, "lang", "left")
    groups = groups.na.fill(0, ["total", "lang_total", "terms"])
    groups = stored(groups.withColumn("least", share(F.lit(0), F.col("total"), F.col("terms"))), "term-groups")

    placed = cells.join(groups, GROUP).withColumn("p", share(F.col("n"), F.col("total"), F.col("terms")))
    usual = share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    marked = placed.withColumn("q", usual).where("p > q").select(*GROUP, F.col("term").alias("item"), gap(F.col("p"), F.col("q")).alias("value"))

    in_order = Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item")
    pairs = source_gaps(placed.select(*GROUP, "term", "p", "least"), groups).withColumn("rank", F.row_number().over(in_order))
    terms = marked.withColumn("rank", F.row_number().over(in_order)).where(F.col("rank") <= top)
    return pairs.withColumn("part", F.lit("pair")).unionByName(terms.withColumn("part", F.lit("term"))).select(
        *GROUP, "part", "item", F.col("value").cast("bigint").alias("value"), "rank"
    )


# What ``audit_sources`` returns with its usual settings, term by term.
SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
  SELECT row_number() OVER () AS row_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source, coalesce(text, '') AS text
  FROM documents),
words AS (
  SELECT row_id, lang, source,
    translate(unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')),
      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term
  FROM docs),
kept AS (
  SELECT lang, term, count(*) AS lang_n FROM words GROUP BY lang, term HAVING count(DISTINCT row_id) >= 10),
langs AS (SELECT lang, count(*) AS v, sum(lang_n)::HUGEINT AS lang_total FROM kept GROUP BY lang),
found AS (
  SELECT w.lang, w.source, w.term, count(*) AS n FROM words w JOIN kept k ON w.lang = k.lang AND w.term = k.term
  GROUP BY ALL),
groups AS (
  SELECT g.lang, g.source, coalesce((SELECT sum(n) FROM found f WHERE f.lang = g.lang AND f.source = g.source), 0)::HUGEINT AS total
  FROM (SELECT DISTINCT lang, source FROM docs) g),
shares AS (
  SELECT g.lang, g.source, k.term, coalesce(f.n, 0) AS n,
    1 + 1000000000::HUGEINT * (coalesce(f.n, 0) + 2) // (g.total + 2 * l.v) AS p,
    1 + 1000000000::HUGEINT * (k.lang_n + 2) // (l.lang_total + 2 * l.v) AS q
  FROM groups g JOIN langs l ON g.lang = l.lang JOIN kept k ON k.lang = g.lang
  LEFT JOIN found f ON f.lang = g.lang AND f.source = g.source AND f.term = k.term),
gaps AS (
  SELECT a.lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS value
  FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL),
parts AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(g.value, 0) AS value
  FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN gaps g ON g.lang = a.lang AND g.source = a.source AND g.item = b.source
  UNION ALL
  SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM shares WHERE n > 0 AND p > q)
SELECT lang, source, part, item, CAST(value AS BIGINT) AS value,
  CAST(row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS INTEGER) AS rank
FROM parts
QUALIFY part = 'pair' OR rank <= 10
"""
