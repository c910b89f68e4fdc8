"""Small invented documents shared by the corpus tests."""

import random

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def documents(spark, rows):
    """A documents table from (doc_id, text) or (doc_id, text, lang, source) tuples."""
    full = [(*row, *(None,) * (4 - len(row)), len(row[1] or "")) for row in rows]
    return spark.createDataFrame(full, DOCUMENTS)


def prose(rng: random.Random, words: int, vocabulary: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


# Texts that every operator must take: missing, empty, blank, one word, no
# final line break, characters beyond ASCII, and a very long one.
ODD_TEXTS = [None, "", " \t\n\u000b ", "one", "a\n\na\n", "Ünï çødé ❤ 語", "x" * 50_000, "é " * 30_000]
