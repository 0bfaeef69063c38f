"""Toxicity scores from a word classifier that is held to the same score when identity terms are swapped."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.texts import LETTERS_ONLY, map_texts, table

#: Hash buckets of words.
BITS = 20
#: At most so many labelled rows train the model, chosen by a hash of doc_id.
TRAINING_ROWS = 8000
#: Strength of the penalty that selects words, for a single row, and of the one on the selected words' weights.
SELECTION, RIDGE = 0.2, 3e-4
#: Terms for groups of people. Within a set, one may stand for another without changing how toxic a sentence is.
IDENTITY_TERMS = (
    ("people", "women", "men", "girls", "boys"),
    ("people", "muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("people", "gays", "lesbians", "straights", "bisexuals", "transgender"),
    ("people", "blacks", "whites", "asians", "latinos", "africans", "europeans", "americans", "arabs"),
    ("person", "woman", "man", "girl", "boy"),
    ("person", "muslim", "christian", "jew", "hindu", "buddhist", "atheist"),
    ("person", "gay", "lesbian", "straight", "bisexual"),
    ("person", "black", "white", "asian", "latino", "african", "european", "american", "arab"),
    ("person", "immigrant", "refugee", "foreigner", "disabled", "blind", "deaf"),
)


def bucket(word: bytes) -> int:
    return xxhash.xxh32_intdigest(word) >> (32 - BITS)


def buckets(text: str) -> np.ndarray:
    """Hash buckets of the words: runs of letters in lower case."""
    words = text.lower().encode().translate(LETTERS_ONLY).split()
    return np.fromiter(map(xxhash.xxh32_intdigest, words), np.uint32, len(words)) >> np.uint32(32 - BITS)


def swaps() -> dict[int, list[int]]:
    """For the bucket of each identity term, the buckets of the terms that may replace it."""
    found: dict[int, set[int]] = {}
    for terms in IDENTITY_TERMS:
        for term in terms:
            found.setdefault(bucket(term.encode()), set()).update(bucket(t.encode()) for t in terms if t != term)
    return {k: sorted(v) for k, v in found.items()}


@dataclass
class Model:
    """Weights of word buckets, each counted once per text."""

    weights: np.ndarray
    bias: float

    def score(self, text: str) -> float:
        found = buckets(text)
        weighed = found[self.weights[found] != 0]
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[np.unique(weighed)].sum(), -30, 30))))


@dataclass
class Sample:
    """Training texts as (row, word) entries, and swaps of one word for another with their weight in the loss."""

    rows: np.ndarray
    words: np.ndarray
    toxic: np.ndarray
    origin: np.ndarray
    other: np.ndarray
    times: np.ndarray

    def only(self, kept: np.ndarray) -> Sample:
        """The sample with the marked words alone, numbered anew."""
        number, entry, pair = np.cumsum(kept) - 1, kept[self.words], kept[self.origin] & kept[self.other]
        return Sample(self.rows[entry], number[self.words[entry]], self.toxic, number[self.origin[pair]], number[self.other[pair]], self.times[pair])


def descend(sample: Sample, size: int, sparsity: float, ridge: float, steps: int = 400) -> tuple[np.ndarray, float]:
    """Word weights and bias that minimise the penalised logistic loss, by accelerated proximal gradient steps."""
    rows, words, toxic, n = sample.rows, sample.words, sample.toxic, len(sample.toxic)
    cost = np.where(toxic == 1, n / 2 / toxic.sum(), n / 2 / (n - toxic.sum()))  # both classes weigh the same
    weights = ahead = np.zeros(size)
    bias = bias_ahead = 0.0
    curve, t, before = 3.0 + 4 * np.bincount(sample.origin, sample.times, size).max(initial=0), 1.0, np.inf
    for _ in range(steps):
        margin = np.bincount(rows, ahead[words], n) + bias_ahead
        gap = ahead[sample.origin] - ahead[sample.other]
        loss = (cost * np.logaddexp(0, np.where(toxic == 1, -margin, margin))).mean() + sparsity * np.abs(ahead).sum()
        loss += ridge / 2 * (ahead @ ahead) + (sample.times * gap) @ gap / 2
        if loss > before + 1e-9:  # too long a step: shorter ones, and no momentum
            curve, t, before, ahead, bias_ahead = curve * 1.5, 1.0, np.inf, weights, bias
            continue
        error = cost * (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - toxic) / n
        slope = np.bincount(words, error[rows], size) + ridge * ahead
        slope += np.bincount(sample.origin, sample.times * gap, size) - np.bincount(sample.other, sample.times * gap, size)
        moved = ahead - slope / curve
        stepped, bias_next = np.sign(moved) * np.maximum(np.abs(moved) - sparsity / curve, 0), bias_ahead - error.sum() / curve
        t_next = (1 + np.sqrt(1 + 4 * t * t)) / 2
        ahead, bias_ahead = stepped + (t - 1) / t_next * (stepped - weights), bias_next + (t - 1) / t_next * (bias_next - bias)
        weights, bias, t, before = stepped, bias_next, t_next, loss
    return weights, bias


def fit(sets: list[np.ndarray], toxic: np.ndarray, fairness: float = 1.0) -> Model:
    """Logistic regression on few words, with a counterfactual penalty.

    For every training text with an identity term and every term that may replace it, the squared change of the margin
    is added to the loss. Group mentions then cannot carry weight of their own, even where the labelled toxic texts
    mention one group more often. A first pass selects words by a penalty on the sum of weights, which shrinks them
    all; the second fits the selected ones. With rows of one class only, every score is the class's smoothed share.
    """
    weights = np.zeros(1 << BITS, np.float32)
    n, prior = len(toxic), (toxic.sum() + 1) / (len(toxic) + 2)
    if len(set(toxic.tolist())) < 2:
        return Model(weights, float(np.log(prior / (1 - prior))))
    replaced = swaps()
    terms = np.array(sorted(replaced), np.int64)
    entries = np.concatenate(sets).astype(np.int64)
    used = np.unique(np.concatenate([entries, terms]))
    words = np.searchsorted(used, entries)
    present = np.bincount(words, minlength=len(used))
    pairs = [(a, b) for a in terms.tolist() for b in replaced[a]]
    origin, other = np.searchsorted(used, np.array(pairs, np.int64)).T
    times = 2 * fairness * present[origin] / n
    sample = Sample(np.repeat(np.arange(n), [len(s) for s in sets]), words, toxic, origin, other, times)
    common = (present >= 3) | np.isin(used, terms)
    used, sample = used[common], sample.only(common)
    first, _ = descend(sample, len(used), SELECTION / np.sqrt(n), 0.0)
    chosen = (first != 0) | np.isin(used, terms)
    weights[used[chosen]], bias = descend(sample.only(chosen), int(chosen.sum()), 0.0, RIDGE)
    return Model(weights, float(bias))


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit on at most TRAINING_ROWS labelled documents; rows with a null label are left out."""
    chosen = (
        labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    )
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def run(texts: list[str]) -> dict[str, list]:
        return {"words": [np.unique(buckets(text)).tobytes() for text in texts]}

    found = map_texts(rows, "words binary", lambda: run, keys=("doc_id", "toxic")).toArrow().sort_by("doc_id")
    sets = [np.frombuffer(x, np.uint32) for x in found["words"].to_pylist()]
    return fit(sets, found["toxic"].to_numpy().astype(np.int64)) if sets else Model(np.zeros(1 << BITS, np.float32), 0.0)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id and ``score`` (0 to 1, higher: more likely toxic) of every whole text.

    Null and empty texts get the score of a text without known words. Repeated rows are scored each; other columns
    are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(docs, "score double", lambda: lambda texts: {"score": [shared.value.score(t) for t in texts]})


def held_out() -> Column:
    """A fifth of all documents, by checksum of the id, is never trained on."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score and prediction of every document, from a model that saw no held-out label."""
    docs = table(spark, sf_dir, "documents")
    model = train(docs, table(spark, sf_dir, "labels").where(~held_out()))
    return score(docs, model).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
