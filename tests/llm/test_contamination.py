import random

from pyspark.sql import functions as F

from tests.llm.support import ODD_TEXTS, documents, prose
from tillroll.llm.contamination import align, drop_contaminated, find_contamination
from tillroll.llm.shingles import hash_words


def alignment(item, passage):
    """The best local alignment, cell by cell."""
    best, last = 0, [0] * (len(passage) + 1)
    for a in item:
        row = [0]
        for j, b in enumerate(passage):
            row.append(max(0, last[j] + (1 if a == b else -0.5), last[j + 1] - 0.5, row[j] - 0.5))
        best, last = max(best, *row), row
    return best / len(item)


def test_alignment_matches_the_cell_by_cell_version():
    rng = random.Random(1)
    for _ in range(50):
        item, passage = (" ".join(rng.choice("abcd") for _ in range(n)) for n in (rng.randrange(1, 12), 15))
        words, bounds = hash_words([item, passage])
        got = align(words[: bounds[1]], words[bounds[1] :][None])
        assert abs(got[0] - alignment(item.split(), passage.split())) < 1e-5


def test_exact_and_edited_copies_are_found_and_others_are_not(spark):
    rng = random.Random(2)
    items = [prose(rng, rng.randrange(12, 60), 300) for _ in range(30)]
    benchmark = spark.createDataFrame([(i, text) for i, text in enumerate(items)] + [(98, None), (99, "")], "item_id bigint, text string")
    rows, expected = [(1000 + i, text) for i, text in enumerate(ODD_TEXTS)], set()
    for i in range(120):
        words = prose(rng, rng.randrange(5, 400), 300).split()
        if i % 3 == 0:
            copy = items[i % 30].split()
            if i % 2:  # change one word, drop one and add one
                copy[len(copy) // 2] = "changed"
                del copy[len(copy) // 4]
                copy.insert(3 * len(copy) // 4, "added")
            at = rng.randrange(len(words))
            words[at:at] = copy
            expected.add((i, i % 30))
        rows.append((i, " ".join(words)))
    docs = documents(spark, rows).withColumn("item_id", F.lit("mine"))
    for block in (5000, 7):
        found = {(r.doc_id, r.item_id) for r in find_contamination(docs, benchmark, block_items=block).collect()}
        assert found == expected
    kept = drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r[0] for r in rows} - {doc for doc, _ in expected}
    assert find_contamination(docs.limit(0), benchmark).count() == 0
    assert find_contamination(docs, benchmark.limit(0)).count() == 0


def test_a_common_phrase_alone_is_no_leak(spark):
    benchmark = spark.createDataFrame([(1, "what is the capital of france"), (2, "name three rivers")], "item_id bigint, text string")
    rows = [(1, "nobody knows what is the matter"), (2, "asked: what is the capital of france today"), (3, "please name three rivers now")]
    found = {(r.doc_id, r.item_id) for r in find_contamination(documents(spark, rows), benchmark).collect()}
    assert found == {(2, 1), (3, 2)}
