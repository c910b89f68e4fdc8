"""Naming a text's language with a bidirectional recurrent network over bytes.

Two gated recurrent layers read a stretch of bytes, one from either end. At
every byte their states together give a probability for each language, and a
document's probabilities are the mean over all its bytes. The network is
trained on labelled documents by backpropagation through time.

Training runs on the driver over a bounded sample of stretches, which does not
grow with the corpus. Prediction reads every byte of every text, cut into
stretches that are computed side by side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STATES = 8
STRETCH = 96
SAMPLE_DOCUMENTS = 6000
TRAINING_STEPS = 300
BATCH = 256
LEARNING_RATE = 0.02
SIDE_BY_SIDE = 4096
UNKNOWN = "und"


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class ByteNetwork:
    """Weights for both directions (first axis), and the output layer.

    ``of_byte`` is what each byte adds to the update gate, the reset gate and
    the candidate state; ``of_state`` does the same for the last state.
    """

    def __init__(self, languages: list[str], states: int = STATES, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.languages, self.states = languages, states
        self.weights = {
            "of_byte": rng.normal(0, 0.3, (2, 3 * states, 256)),
            "of_state": rng.normal(0, 0.3, (2, 3 * states, states)),
            "out": rng.normal(0, 0.3, (len(languages), 2 * states)),
            "bias": np.zeros((len(languages), 1)),
        }
        self.weights = {name: value.astype(np.float32) for name, value in self.weights.items()}

    def run(self, data: np.ndarray, trace: list | None = None) -> np.ndarray:
        """The states at every byte of ``data`` (time, stretch): shape (time, 2 * states, stretch)."""
        size, (time, count) = self.states, data.shape
        of_byte, of_state = self.weights["of_byte"], self.weights["of_state"]
        found = np.empty((time, 2, size, count), np.float32)
        state = np.zeros((2, size, count), np.float32)
        for t in range(time):
            given = np.stack((of_byte[0][:, data[t]], of_byte[1][:, data[time - 1 - t]]))
            past = of_state @ state
            gates = sigmoid(given[:, : 2 * size] + past[:, : 2 * size])
            keep, reset = gates[:, :size], gates[:, size:]
            new = np.tanh(given[:, 2 * size :] + reset * past[:, 2 * size :])
            if trace is not None:
                trace.append((state, keep, reset, new, past[:, 2 * size :]))
            state = new + keep * (state - new)
            found[t, 0], found[time - 1 - t, 1] = state[0], state[1]
        return found.reshape(time, 2 * size, count)

    def probabilities(self, states: np.ndarray) -> np.ndarray:
        """Per byte and stretch, the probability of each language: (time, language, stretch)."""
        scores = self.weights["out"] @ states + self.weights["bias"]
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def gradients(self, data: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """How the mean log loss over all bytes changes with every weight."""
        size, (time, count) = self.states, data.shape
        trace: list = []
        states = self.run(data, trace)
        wrong = self.probabilities(states)
        wrong[:, labels, np.arange(count)] -= 1
        wrong /= time * count
        found = {name: np.zeros_like(value) for name, value in self.weights.items()}
        found["out"] = np.einsum("tlb,tsb->ls", wrong, states, optimize=True)
        found["bias"] = wrong.sum(axis=(0, 2))[:, None]
        direct = (self.weights["out"].T @ wrong).reshape(time, 2, size, count)
        one_hot, carried = np.eye(256, dtype=np.float32), np.zeros((2, size, count), np.float32)
        of_state = self.weights["of_state"]
        for t in reversed(range(time)):
            before, keep, reset, new, past = trace[t]
            change = carried + np.stack((direct[t, 0], direct[time - 1 - t, 1]))
            at_new = change * (1 - keep) * (1 - new * new)
            at_keep = change * (before - new) * keep * (1 - keep)
            at_reset = at_new * past * reset * (1 - reset)
            through = np.concatenate((at_keep, at_reset, at_new * reset), axis=1)
            inputs = np.concatenate((at_keep, at_reset, at_new), axis=1)
            carried = change * keep + of_state.transpose(0, 2, 1) @ through
            found["of_state"] += through @ before.transpose(0, 2, 1)
            found["of_byte"] += inputs @ one_hot[np.stack((data[t], data[time - 1 - t]))]
        return found

    def train(self, stretches: np.ndarray, labels: np.ndarray, steps: int = TRAINING_STEPS, seed: int = 2) -> None:
        """Fit the weights to ``stretches`` (one per row) by Adam."""
        rng = np.random.default_rng(seed)
        first = {name: np.zeros_like(value) for name, value in self.weights.items()}
        second = {name: np.zeros_like(value) for name, value in self.weights.items()}
        for step in range(1, steps + 1):
            chosen = rng.integers(0, len(labels), BATCH)
            rate = LEARNING_RATE * (1 - step / (steps + 1))
            for name, slope in self.gradients(np.ascontiguousarray(stretches[chosen].T), labels[chosen]).items():
                first[name] += 0.1 * (slope - first[name])
                second[name] += 0.01 * (slope * slope - second[name])
                self.weights[name] -= rate * (first[name] / (1 - 0.9**step)) / (np.sqrt(second[name] / (1 - 0.99**step)) + 1e-8)

    def document_probabilities(self, texts: list[bytes]) -> np.ndarray:
        """The mean probabilities over all bytes of each text; texts must not be empty."""
        cuts = [-(-len(text) // STRETCH) for text in texts]
        filled = b"".join(text.ljust(cut * STRETCH) for text, cut in zip(texts, cuts, strict=True))
        data = np.frombuffer(filled, np.uint8).reshape(-1, STRETCH)
        used = np.full(len(data), STRETCH)
        used[np.cumsum(cuts) - 1] = [len(text) - (cut - 1) * STRETCH for text, cut in zip(texts, cuts, strict=True)]
        sums = np.empty((len(data), len(self.languages)), np.float32)
        for begin in range(0, len(data), SIDE_BY_SIDE):
            part = slice(begin, begin + SIDE_BY_SIDE)
            found = self.probabilities(self.run(np.ascontiguousarray(data[part].T)))
            counted = np.arange(STRETCH)[:, None] < used[part]
            sums[part] = np.einsum("tlb,tb->bl", found, counted.astype(np.float32), optimize=True)
        return np.add.reduceat(sums, np.cumsum([0, *cuts[:-1]])) / np.array([[len(text)] for text in texts])


def train_network(labelled: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> ByteNetwork | None:
    """A network trained on ``text`` and ``lang`` of ``labelled``; None if no row has both.

    It sees one stretch of each of at most ``sample`` documents, chosen by a
    hash of their text and spread evenly over the languages.
    """
    place = F.pmod(F.xxhash64("text"), F.greatest(F.lit(1), F.length("text") - STRETCH)).cast("int") + 1
    rows = labelled.where("lang IS NOT NULL AND text != ''")
    languages = sorted(r["lang"] for r in rows.select("lang").distinct().collect())
    if not languages:
        return None
    stretches, labels = [], []
    for i, language in enumerate(languages):
        chosen = (
            rows.where(F.col("lang") == language)
            .select(F.xxhash64(F.lit(3), "text").alias("turn"), F.substring("text", place, F.lit(STRETCH)).alias("stretch"))
            .orderBy("turn", "stretch")
            .limit(-(-sample // len(languages)))
        )
        found = [r["stretch"].encode()[:STRETCH].ljust(STRETCH) for r in chosen.collect()]
        stretches += found
        labels += [i] * len(found)
    network = ByteNetwork(languages)
    network.train(np.frombuffer(b"".join(stretches), np.uint8).reshape(-1, STRETCH), np.array(labels))
    return network


def predict_languages(documents: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """Per document: ``doc_id``, ``language`` and ``score``, the mean probability over its bytes.

    A missing text, or one without a letter, is ``und`` with score 0, and so
    is every text without a network.
    """

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            names, scores = [UNKNOWN] * len(batch), np.zeros(len(batch))
            known = [i for i, text in enumerate(batch["text"]) if network and text and any(map(str.isalpha, text))]
            for begin in range(0, len(known), 200):
                part = known[begin : begin + 200]
                found = network.document_probabilities([batch["text"].iat[i].encode() for i in part])
                scores[part] = found.max(axis=1).clip(0, 1)
                for i, best in zip(part, found.argmax(axis=1), strict=True):
                    names[i] = network.languages[best]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "language": names, "score": scores})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInPandas(predict, f"doc_id {kind}, language string, score double")


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents that training never sees."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))
