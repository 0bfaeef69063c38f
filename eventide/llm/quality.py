"""Quality verdicts: fixed counting rules, then a calibrated classifier trained on labelled rows."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.texts import codepoints, hashes, map_texts, table

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\v\f\r"
#: Hash buckets of word features, and as many again of character trigrams.
BUCKETS = 2048
#: At most so many labelled rows train the model, chosen by a hash of doc_id.
TRAINING_ROWS = 3000
#: Probability of good quality from which a document stays.
KEEP_FROM = 0.3


def repeated_words(words: np.ndarray, size: int = REPEAT_WINDOW) -> int:
    """Words that lie in a window of ``size`` words which occurs at least twice."""
    n = len(words) - size + 1
    if n < 2:
        return 0
    windows = np.zeros(n, np.uint64)
    for i in range(size):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + words[i : i + n]
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    seen = np.zeros(len(words) + size, np.int64)
    seen[size:][:n] = np.isin(windows, twice)
    seen = np.cumsum(seen)
    return int(np.count_nonzero(seen[size:] > seen[:-size]))


def counts(text: str, words: np.ndarray) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words of a text."""
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    return (
        len(words),
        len(text) - sum(map(text.count, BLANKS)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def features(text: str, words: np.ndarray) -> np.ndarray:
    """Square roots of the shares of hashed words and of hashed character trigrams."""
    points = codepoints(text)
    grams = points[:-2] * np.uint32(0x9E3779B1) + points[1:-1] * np.uint32(0x85EBCA77) + points[2:] * np.uint32(0xC2B2AE3D)
    grams = (grams * np.uint32(0x27D4EB2F)) >> np.uint32(21)
    found = np.empty(2 * BUCKETS, np.float32)
    for at, hashed in ((0, (words >> np.uint64(53)).astype(np.int64)), (BUCKETS, grams)):
        found[at : at + BUCKETS] = np.bincount(hashed, minlength=BUCKETS) / max(1, len(hashed))
    return np.sqrt(found)


@dataclass
class Model:
    """Linear weights and the two numbers that turn a margin into a calibrated probability."""

    weights: np.ndarray
    slope: float
    shift: float

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * (x @ self.weights) + self.shift, -30, 30)))


def fit(x: np.ndarray, y: np.ndarray, penalty: float = 1e-4, steps: int = 400) -> Model:
    """Logistic regression on four fifths of the rows, its margins calibrated on the other fifth.

    With rows of one class only, every probability is the share of that class, smoothed by one row of each.
    """
    prior = (y.sum() + 1) / (len(y) + 2)
    if len(set(y.tolist())) < 2 or len(y) < 10:
        return Model(np.zeros(x.shape[1], np.float32), 0.0, float(np.log(prior / (1 - prior))))
    held = np.arange(len(y)) % 5 == 4
    a, b = x[~held], y[~held].astype(np.float32)
    balance = np.where(b == 1, 0.5 / max(1, b.sum()), 0.5 / max(1, len(b) - b.sum())).astype(np.float32)
    weights = momentum = np.zeros(x.shape[1], np.float32)
    for step in range(steps):
        error = (1 / (1 + np.exp(-(a @ momentum))) - b) * balance
        ahead = momentum - 2.0 * (a.T @ error + penalty * momentum)
        momentum, weights = ahead + step / (step + 3) * (ahead - weights), ahead
    margins, truth = x[held] @ weights, y[held]
    if len(set(truth.tolist())) < 2:
        margins, truth = x @ weights, y
    spread = float(margins.std()) or 1.0
    design, found = np.stack([margins / spread, np.ones(len(margins))], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ found, -30, 30)))
        slope = design.T @ (truth - p) - 0.01 * found
        found = found + np.linalg.solve((design.T * (p * (1 - p))) @ design + 0.01 * np.eye(2), slope)
    return Model(weights, float(found[0] / spread), float(found[1]))


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit on at most TRAINING_ROWS labelled documents; rows with a null label are left out."""
    chosen = (
        labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    )
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def run(texts: list[str]) -> dict[str, list]:
        return {"x": [features(text, hashes(text.encode().split())).tobytes() for text in texts]}

    found = map_texts(rows, "x binary", lambda: run, keys=("doc_id", "quality")).toArrow().sort_by("doc_id")
    x = np.frombuffer(b"".join(found["x"].to_pylist()), np.float32).reshape(-1, 2 * BUCKETS)
    return fit(x, found["quality"].to_numpy().astype(np.int64))


def judge(docs: DataFrame, model: Model, keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """One row per document: its ``keys``, the rule counts, ``base_failed``, ``probability`` of good quality and ``kept``.

    Words are runs of characters other than ASCII blanks. A null or empty text has none and fails. Repeated rows are
    judged each; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def run(texts: list[str]) -> dict[str, list]:
        found, chance = [], []
        for text in texts:
            words = hashes(text.encode().split())
            found.append(counts(text, words))
            chance.append(float(shared.value.probability(features(text, words))))
        return dict(zip(names, map(list, zip(*found)))) | {"probability": chance}

    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    judged = map_texts(docs, ", ".join(f"{n} long" for n in names) + ", probability double", lambda: run, keys=keys)
    return judged.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("probability") >= KEEP_FROM))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts, probability and verdict of every document."""
    docs = table(spark, sf_dir, "documents")
    return judge(docs, train(docs, table(spark, sf_dir, "labels")))
