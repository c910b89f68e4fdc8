import random

import numpy as np

from tests.llm.support import ODD_TEXTS, documents
from tillroll.llm.language import ByteNetwork, predict_languages, train_network

SYLLABLES = {"aa": ["ka", "to", "mi", "ra"], "bb": ["sch", "ung", "ein", "ker"], "cc": ["ção", "lhe", "é", "quo"]}


def text(rng, language, syllables):
    return "".join(rng.choice(SYLLABLES[language]) + rng.choice(["", "", " "]) for _ in range(syllables))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    network = ByteNetwork(["x", "y"], states=3)
    network.weights = {name: value.astype(np.float64) for name, value in network.weights.items()}
    data, labels = rng.integers(97, 100, (6, 4)).astype(np.uint8), np.array([0, 1, 1, 0])

    def loss():
        return -np.log(network.probabilities(network.run(data))[:, labels, np.arange(4)]).mean()

    slopes = network.gradients(data, labels)
    for name, value in network.weights.items():
        for at in list(np.ndindex(value.shape))[:: max(1, value.size // 9)] + ([(0, 4, 98), (1, 7, 97)] if name == "of_byte" else []):
            step = 1e-2
            value[at] += step
            above = loss()
            value[at] -= 2 * step
            below = loss()
            value[at] += step
            assert abs((above - below) / (2 * step) - slopes[name][at]) < 1e-3


def test_held_out_documents_are_named_right(spark):
    rng = random.Random(2)
    rows = [(i, text(rng, lang, rng.randrange(20, 200)), lang, None) for i, lang in enumerate(list(SYLLABLES) * 150)]
    network = train_network(documents(spark, rows[:300]))
    found = {r.doc_id: r for r in predict_languages(documents(spark, rows[300:]), network).collect()}
    assert np.mean([found[i].language == lang for i, _, lang, _ in rows[300:]]) > 0.97
    assert all(0 <= r.score <= 1 for r in found.values())

    odd = {r.doc_id: r.language for r in predict_languages(documents(spark, list(enumerate([*ODD_TEXTS, "12 -- 3", "½ ²", "①②"]))), network).collect()}
    assert [i for i, language in odd.items() if language == "und"] == [0, 1, 2, *range(len(ODD_TEXTS), len(ODD_TEXTS) + 3)]
    assert predict_languages(documents(spark, rows).limit(0), network).count() == 0
    assert train_network(documents(spark, [(1, None), (2, "x")])) is None
