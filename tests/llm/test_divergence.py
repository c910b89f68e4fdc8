import random

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tests.llm.support import ODD_TEXTS, documents, prose
from tillroll.llm.divergence import SOURCE_DIVERGENCE_SQL, audit_sources, sort_pointers


def expected(rows):
    """The statement's result over (doc_id, text, lang, source) rows."""
    con = duckdb.connect()
    columns = zip(*[(*row, *(None,) * (4 - len(row))) for row in rows], strict=True)
    table = pa.table(dict(zip(("doc_id", "text", "lang", "source"), columns, strict=True)))
    con.register("documents", table)
    return sorted(con.execute(SOURCE_DIVERGENCE_SQL).fetchall())


def test_audit_matches_its_statement(spark):
    rng = random.Random(1)
    rows = []
    for i in range(240):
        # Each source has words of its own, longer than eight letters and sharing beginnings.
        source = rng.choice(["news", "news", "web", "böoks", None])
        own = " ".join(rng.choice(["Mississippi", "mississippian", "missis", f"{source}word", "ÉCOLE", "école"]) for _ in range(20))
        words = prose(rng, 30, 12).translate(str.maketrans("0123456789", "abcdefghij"))
        rows.append((i, f"{words}, {own}", rng.choice(["en", "fr", None]), source))
    rows += [(900 + i, text, "en", "odd") for i, text in enumerate(ODD_TEXTS)]
    rows += [(950, None, "xx", "silent"), (951, "", "xx", "silent too"), (952, "alone", "xy", None)]
    rows.append(rows[0])
    docs = documents(spark, rows).withColumn("term", F.lit("mine")).withColumn("item", F.lit(1))
    for dealt in (docs, docs.repartition(7)):
        assert sorted(map(tuple, audit_sources(dealt).collect())) == expected(rows)


def test_many_texts_in_one_slice_do_not_run_together(spark):
    rows = [(i, "ab", "en", "s") for i in range(10)] + [(10, None, "en", "s"), (11, "ab", "en", "t")]
    found = audit_sources(documents(spark, rows).coalesce(1)).collect()
    assert sorted(map(tuple, found)) == expected(rows)
    assert {r.item for r in found if r.part == "term"} <= {"ab"}


def test_empty_table(spark):
    assert audit_sources(documents(spark, [])).count() == 0


def test_pointer_sort_keeps_equal_words_in_order():
    rng = random.Random(2)
    words = ["".join(rng.choice("ab") for _ in range(rng.randrange(1, 30))).encode() for _ in range(500)] * 2
    ends = np.cumsum([len(word) for word in words])
    data = np.frombuffer(b"".join(words) + bytes(8), np.uint8)
    order, first = sort_pointers(data, ends - [len(word) for word in words], ends)
    assert order.tolist() == sorted(range(len(words)), key=lambda i: (words[i], i))
    in_order = [words[i] for i in order]
    assert first.tolist() == [i == 0 or in_order[i] != in_order[i - 1] for i in range(len(words))]
