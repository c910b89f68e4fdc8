"""Hashes of words and word sequences, for many texts at once.

Words are runs of characters other than blank, tab, line and page breaks, with
A-Z lower-cased. Everything works on 64-bit hashes in numpy arrays, so a word
costs a few nanoseconds and no Python object.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

from tillroll.llm.frames import BLANKS

PIECE = 1 << 20
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64

BLANK = np.isin(np.arange(256), list(BLANKS.encode()))
# A random number per byte value; capitals share that of their small letter.
CODES = np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64)
CODES[ord("A") : ord("Z") + 1] = CODES[ord("a") : ord("z") + 1]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return values ^ (values >> np.uint64(33))


def powers(base: int, count: int) -> np.ndarray:
    """The first ``count`` powers of ``base``, from a table that is kept."""
    return power_table(base, 1 << count.bit_length())[:count]


@lru_cache(maxsize=32)
def power_table(base: int, size: int) -> np.ndarray:
    found = np.full(size, base, np.uint64)
    found[0] = 1
    return np.cumprod(found, dtype=np.uint64)


def hash_words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words of ``texts``, and where each text's words begin in them (one bound more than texts).

    A word's hash is a polynomial in its bytes, taken from running sums over
    pieces of about a megabyte, so memory does not depend on text length.
    """
    parts = [(text or "").encode() for text in texts]
    data = np.frombuffer(b"\n".join(parts) + b"\n", np.uint8)
    blank = BLANK[data]
    edges = np.flatnonzero(np.diff(np.concatenate(([True], blank)).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    offsets = np.concatenate(([0], np.cumsum([len(part) + 1 for part in parts])))
    hashes = np.empty(len(starts), np.uint64)
    forth, back = powers(BASE, 0), powers(1, 0)
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + PIECE, "right")))
        first, last = starts[at], ends[to - 1]
        if last - first > len(forth):
            size = max(PIECE, int(last - first))
            forth, back = powers(BASE, size), powers(pow(BASE, -1, 1 << 64), size)
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(CODES[data[first:last]] * forth[: last - first], dtype=np.uint64)))
        hashes[at:to] = (sums[ends[at:to] - first] - sums[starts[at:to] - first]) * back[starts[at:to] - first]
        at = to
    return mix(hashes), np.searchsorted(starts, offsets)


def hash_sequences(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of ``size`` successive words."""
    if len(words) < size:
        return np.empty(0, np.uint64)
    found = words[: len(words) - size + 1].copy()
    for k in range(1, size):
        found = found * np.uint64(BASE) + words[k : len(words) - size + 1 + k]
    return mix(found)


def shingle_sets(texts: list[str | None], size: int) -> list[np.ndarray]:
    """Per text, the sorted distinct hashes of its runs of ``size`` words.

    A text with fewer words has its whole sequence as its only shingle, and a
    text without words has none.
    """
    words, bounds = hash_words(texts)
    runs = hash_sequences(words, size)
    found = []
    for begin, end in zip(bounds[:-1], bounds[1:], strict=True):
        if end - begin >= size:
            found.append(np.unique(runs[begin : end - size + 1]))
        else:
            found.append(hash_sequences(words[begin:end], int(end - begin)) if end > begin else np.empty(0, np.uint64))
    return found
