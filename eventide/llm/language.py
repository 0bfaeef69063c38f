"""Language of a text by a small convolutional network over its bytes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.texts import map_texts, table

#: Bytes per window; a text is cut into as many as it needs, the last one filled with zero bytes.
WINDOW = 256
#: Filter widths in bytes, with FILTERS filters each.
WIDTHS = (2, 3, 4)
FILTERS = 8
#: At most so many documents of known language train the network, the same number of each language where there are
#: enough, chosen by a hash of doc_id; of each, at most SAMPLED windows spread evenly over the text.
TRAINING_ROWS = 3000
SAMPLED = 3
#: Windows that go through the network at once.
BLOCK = 512


def windows(text: bytes) -> np.ndarray:
    """The whole text as rows of WINDOW bytes."""
    return np.frombuffer(text.ljust(-(-max(len(text), 1) // WINDOW) * WINDOW, b"\0"), np.uint8).reshape(-1, WINDOW)


@dataclass
class Network:
    """Per width and offset a table of byte by filter, then filter biases and a softmax layer over ``languages``."""

    languages: list[str]
    tables: list[np.ndarray]
    bias: np.ndarray
    layer: np.ndarray
    offset: np.ndarray

    def pooled(self, block: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Largest response of each filter in each window, cut off at zero, and where it lies."""
        best, places = [], []
        for width, filters in zip(WIDTHS, self.tables):
            n = WINDOW - width + 1
            response = filters[0][block[:, :n]]
            for k in range(1, width):
                response += filters[k][block[:, k : k + n]]
            best.append(response.max(1))
            places.append(response)
        return np.maximum(np.concatenate(best, 1) + self.bias, 0), places

    def log_probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Log probability of each language for each window."""
        out = [self.pooled(rows[i : i + BLOCK])[0] @ self.layer + self.offset for i in range(0, len(rows), BLOCK)]
        margins = np.concatenate(out)
        margins -= margins.max(1, keepdims=True)
        return margins - np.log(np.exp(margins).sum(1, keepdims=True))

    def classify(self, texts: list[str]) -> tuple[list[str], list[float]]:
        """Language and its probability for each text: windows vote with their log probabilities, weighted by length."""
        cut = [windows(text.encode()) for text in texts]
        rows = np.concatenate(cut)
        votes = self.log_probabilities(rows) * np.count_nonzero(rows, 1)[:, None]
        starts = np.cumsum([0, *map(len, cut[:-1])])
        total = np.add.reduceat(votes, starts) / np.maximum(1, np.add.reduceat(np.count_nonzero(rows, 1), starts))[:, None]
        total = np.exp(total - total.max(1, keepdims=True))
        total /= total.sum(1, keepdims=True)
        known = [any(map(str.isalpha, text)) for text in texts]
        return (
            [self.languages[i] if k else "und" for i, k in zip(total.argmax(1), known)],
            [float(s) if k else 0.0 for s, k in zip(total.max(1), known)],
        )


def fit(rows: np.ndarray, labels: np.ndarray, languages: list[str], epochs: int = 12, size: int = 64, seed: int = 7) -> Network:
    """Train with Adam on windows and their languages. A third of the windows is cut short, as short texts are."""
    chance = np.random.default_rng(seed)
    tables = [(chance.standard_normal((w, 256, FILTERS)) * 0.3).astype(np.float32) for w in WIDTHS]
    for filters in tables:
        filters[:, 0] = -1.0  # filling never wins the pooling
    n = FILTERS * len(WIDTHS)
    net = Network(languages, tables, np.zeros(n, np.float32), (chance.standard_normal((n, len(languages))) * 0.3).astype(np.float32), np.zeros(len(languages), np.float32))
    state = [(np.zeros_like(p), np.zeros_like(p)) for p in (*net.tables, net.bias, net.layer, net.offset)]
    step = 0
    for epoch in range(epochs):
        rate = 0.02 * (1 - epoch / epochs) + 0.001
        order = chance.permutation(len(rows))
        for start in range(0, len(order), size):
            picked = order[start : start + size]
            block, truth = rows[picked].copy(), labels[picked]
            for i in np.flatnonzero(chance.random(len(block)) < 1 / 3):
                block[i, chance.integers(8, WINDOW) :] = 0
            pooled, responses = net.pooled(block)
            margins = pooled @ net.layer + net.offset
            error = np.exp(margins - margins.max(1, keepdims=True))
            error /= error.sum(1, keepdims=True)
            error[np.arange(len(truth)), truth] -= 1
            error /= len(truth)
            back = (error @ net.layer.T) * (pooled > 0)
            slopes = []
            for j, (width, response) in enumerate(zip(WIDTHS, responses)):
                own, at = back[:, j * FILTERS : (j + 1) * FILTERS], response.argmax(1)
                slope = np.zeros_like(net.tables[j])
                for k in range(width):
                    np.add.at(slope[k], (np.take_along_axis(block, at + k, 1), np.arange(FILTERS)[None]), own)
                slopes.append(slope)
            slopes += [back.sum(0), pooled.T @ error, error.sum(0)]
            step += 1
            for p, g, (m, v) in zip((*net.tables, net.bias, net.layer, net.offset), slopes, state):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= (rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
    return net


def train(docs: DataFrame) -> Network:
    """Fit on documents with a text and a language; without any, the one language is ``und``."""
    known = docs.where("lang is not null and text is not null").select("doc_id", "lang")
    languages = [r.lang for r in known.select("lang").distinct().orderBy("lang").collect()]
    if not languages:
        return Network(["und"], [np.zeros((w, 256, FILTERS), np.float32) for w in WIDTHS], *(np.zeros(s, np.float32) for s in (FILTERS * len(WIDTHS), (FILTERS * len(WIDTHS), 1), 1)))
    each = -(-TRAINING_ROWS // len(languages))
    chosen = None
    for lang in languages:
        own = known.where(F.col("lang") == lang).orderBy(F.xxhash64("doc_id"), "doc_id").limit(each)
        chosen = own if chosen is None else chosen.union(own)
    picked = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def run(texts: list[str]) -> dict[str, list]:
        cut = [windows(text.encode()) for text in texts]
        return {"bytes": [c[np.unique(np.linspace(0, len(c) - 1, SAMPLED).astype(int))].tobytes() for c in cut]}

    found = map_texts(picked, "bytes binary", lambda: run, keys=("doc_id", "lang")).toArrow().sort_by([("doc_id", "ascending"), ("lang", "ascending")])
    parts = [np.frombuffer(b, np.uint8).reshape(-1, WINDOW) for b in found["bytes"].to_pylist()]
    labels = np.repeat([languages.index(x) for x in found["lang"].to_pylist()], [len(p) for p in parts])
    return fit(np.concatenate(parts), labels, languages)


def identify(docs: DataFrame, network: Network) -> DataFrame:
    """doc_id, ``lang_pred`` and its probability ``score`` for every whole text.

    A text that is null or has no letter is ``und`` with score 0. Repeated rows are classified each; other columns
    are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)
    return map_texts(docs, "lang_pred string, score double", lambda: lambda texts: dict(zip(("lang_pred", "score"), shared.value.classify(texts))))


def held_out() -> Column:
    """A quarter of all documents, by checksum of the id, is never trained on."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document, from a network that saw no held-out document."""
    docs = table(spark, sf_dir, "documents")
    return identify(docs, train(docs.where(~held_out()))).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
