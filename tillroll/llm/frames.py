"""Small DataFrame helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.sinks.work import new_work_folder

PIECE_CHARACTERS = 2_000_000
# A word is a run of characters other than blank, tab, line and page breaks.
BLANKS = " \t\n\u000b\f\r"
WORD = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs a read, not a recomputation.
    """
    folder = new_work_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def send_few_rows(df: DataFrame) -> DataFrame:
    """``df``, with its session set to hand Python workers few rows at a time, unless it already says how many.

    Texts are long: Spark's usual 10,000 rows would hold tens of megabytes in
    every worker.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if df.sparkSession.conf.get(name) == "10000":
        df.sparkSession.conf.set(name, "1000")
    return df


def count_words(text: Column) -> Column:
    """The number of words in ``text``; 0 for a missing text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def packed(df: DataFrame, *keys: Column) -> DataFrame:
    """All columns of ``df`` as one struct ``row``, next to ``keys``.

    Operators that return the rows they were given work on this form, so a
    column of theirs never clashes with one of the caller's.
    """
    return df.select(F.struct(*[df[f"`{name}`"] for name in df.columns]).alias("row"), *keys)


def unpacked(df: DataFrame, columns: list[str]) -> DataFrame:
    """The original columns of a ``packed`` DataFrame."""
    return df.select(*[F.col("row").getField(name).alias(name) for name in columns])


def in_pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of ``batches`` in pieces with little ``text`` each, so what a worker derives from them stays small."""
    for batch in batches:
        sizes = np.cumsum([len(text or "") for text in batch["text"]]) // PIECE_CHARACTERS
        for begin, end in zip(*cuts(sizes), strict=True):
            yield batch.iloc[begin:end].reset_index(drop=True)


def cuts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of equal ``values`` begin and end."""
    edges = np.flatnonzero(np.diff(values)) + 1
    return np.concatenate(([0], edges)), np.concatenate((edges, [len(values)]))
