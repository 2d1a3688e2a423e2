"""Quality classifier trained without hand-made labels.

Overlapping heuristics vote on every text: 1 (good), -1 (bad) or 0 (no
opinion). Expectation-maximisation over the counts of all vote patterns
estimates how often each heuristic is right, and from that the probability that
a text with given votes is good. These posteriors label a bounded sample, on
which a linear scorer over hashed character n-grams and the votes is trained;
the scorer then judges every text, also where the heuristics disagree or have
no opinion.

Counts cover all texts. There are at most 3 to the power of the number of
heuristics patterns, which bounds what reaches the driver. About ``SAMPLE`` distinct
texts, chosen by a hash of their content, train the scorer.

Defined results: null, empty and blank texts score 0 and are bad. Where no bad
texts or no good ones are found, the scorer follows the heuristics' majority.
"""

from __future__ import annotations

import re
from collections import Counter
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roofatlas.llm import tables

SAMPLE = 6_000
BUCKETS = 1 << 12
HEURISTICS = 9
GOOD_FROM = 0.5
#: Every heuristic is taken to be right at least this often.
LEAST_ACCURACY = 0.7


def votes_of(text: str) -> list[int]:
    """Each heuristic's vote: 1 good, -1 bad, 0 no opinion."""
    row = text.split()
    if not row:
        return [-1] * HEURISTICS
    words, total = Counter(row), len(row)
    repeated = sum(map(eq, row, row[1:])) > 0.1 * total
    capitals = symbols = runs = cells = short = once = 0
    for w, n in words.items():
        if not w[-1].isalnum():
            symbols += n
            runs += n * (not w[-2:-1].isalnum())
        if w.isupper():
            capitals += n
        if not any(map(str.isalpha, w[:3])):
            cells += n
        elif len(w) < 4:
            short += n
        once += n == 1
    sentences = [s for s in re.split(r"[.!?\n]\s*", text) if len(s) > 20]
    enough = total >= 20 and not repeated
    some = total >= 8
    return [
        -(some and capitals > 0.4 * total),  # written in capitals
        -(some and symbols > 0.6 * total),  # words that end in symbols
        -(runs > 0.3 * total),  # runs of symbols
        -(some and cells > 0.2 * total),  # cells, bullets, rules
        enough * ((short > 0.2 * (total - cells)) - (short < 0.1 * (total - cells))),  # the short words of sentences
        enough * ((once > 0.15 * total) - (once < 0.05 * total)),  # words that occur only once
        -repeated,  # the same word again and again
        -(len(words) < 0.15 * total),  # few words for the length
        -(len(set(sentences)) < 0.6 * len(sentences)),  # the same sentences again
    ]


def votes(text: Column) -> Column:
    """The heuristics' votes on a text column."""

    @F.arrow_udf("array<int>")
    def cast(texts: pa.Array) -> pa.Array:
        return pa.array([votes_of(t.as_py() or "") for t in texts], pa.list_(pa.int32()))

    return cast(text)


def estimate(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Probability that a text is good, for each pattern of votes.

    Expectation-maximisation of a model in which every heuristic that has an
    opinion is right at a rate of its own, its accuracy.
    """
    up, down = patterns == 1, patterns == -1
    good = np.clip(0.6 + np.sign(patterns.sum(axis=1)), 0.01, 0.99)
    for _ in range(rounds):
        right = (counts * good) @ up + (counts * (1 - good)) @ down
        accuracy = np.clip((right + 9) / (counts @ (up | down) + 10), LEAST_ACCURACY, 0.999)
        share = (counts @ good + 1) / (counts.sum() + 2)
        odds = np.log(share / (1 - share)) + (up.astype(int) - down) @ np.log(accuracy / (1 - accuracy))
        new = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        if np.abs(new - good).max() < 1e-6:
            break
        good = new
    return good


def buckets_of(text: str) -> np.ndarray:
    """Hash buckets of all runs of three characters (UTF-8 bytes)."""
    b = np.frombuffer(text.encode(), "u1").astype("u4")
    return ((b[:-2] * 961 + b[1:-1] * 31 + b[2:]) * np.uint32(2654435761)) >> np.uint32(20)


def features_of(text: str) -> np.ndarray:
    """Square roots of the buckets' shares, then the votes against and for the text."""
    seen = np.bincount(buckets_of(text), minlength=BUCKETS)
    cast = np.array(votes_of(text))
    return np.concatenate([np.sqrt(seen / max(1, seen.sum())), cast == -1, cast == 1]).astype("f4")


def fit(x: np.ndarray, good: np.ndarray, rounds: int = 300) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression on soft labels, by accelerated descent."""
    w, b = np.zeros(x.shape[1], "f4"), 0.0
    old_w, old_b = w, b
    for k in range(rounds):
        m = k / (k + 3)
        u, c = w + m * (w - old_w), b + m * (b - old_b)
        miss = (1 / (1 + np.exp(-np.clip(x @ u + c, -30, 30))) - good).astype("f4")
        old_w, old_b = w, b
        w, b = u - 2.0 * (miss @ x / len(x) + 1e-5 * u), c - 2.0 * float(miss.mean())
    return w, b


def train(docs: DataFrame, sample: int = SAMPLE) -> tuple[np.ndarray, float]:
    """The scorer's weights and bias, from the column ``text`` alone."""
    counted = docs.select(votes(F.col("text")).alias("votes")).groupBy("votes").count().collect()
    if not counted:
        return np.zeros(BUCKETS + 2 * HEURISTICS, "f4"), 0.0
    patterns, counts = np.array([r[0] for r in counted]), np.array([r[1] for r in counted], float)
    posterior = {tuple(p): g for p, g in zip(patterns.tolist(), estimate(patterns, counts).tolist())}
    span = 1 << 30
    chosen = docs.where(F.pmod(F.xxhash64("text"), F.lit(span)) < int(span * min(1, sample / counts.sum())))
    chosen = chosen.select("text").distinct()  # however many rows share a text, it is one example

    @F.arrow_udf("struct<good: double, features: binary>")
    def label(texts: pa.Array) -> pa.Array:
        rows = [(t.as_py() or "") for t in texts]
        good = pa.array([posterior[tuple(votes_of(t))] for t in rows], pa.float64())
        return pa.StructArray.from_arrays([good, pa.array([features_of(t).astype("f2").tobytes() for t in rows], pa.binary())], ["good", "features"])

    rows = chosen.select(label(F.col("text")).alias("x")).select("x.*").toPandas()
    if not len(rows):
        return np.zeros(BUCKETS + 2 * HEURISTICS, "f4"), float(np.average(patterns.mean(1), weights=counts))
    return fit(np.stack([np.frombuffer(f, "f2") for f in rows["features"]]).astype("f4"), rows["good"].to_numpy("f4"))


def score(text: Column, model: tuple[np.ndarray, float]) -> Column:
    """Probability that a text is good, by the trained scorer."""
    weights, bias = model

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        rows = (t.as_py() or "" for t in texts)
        return pa.array([float(1 / (1 + np.exp(-np.clip(features_of(t) @ weights + bias, -30, 30)))) if t.strip() else 0.0 for t in rows], pa.float64())

    return scores(text)


def good_texts(docs: DataFrame, least: float = GOOD_FROM) -> DataFrame:
    """The rows whose text the scorer calls good."""
    return docs.where(score(F.col("text"), train(docs)) >= least)


def judged_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document's quality score, and whether it is good enough to keep."""
    docs = tables.read(spark, base, "documents").select("doc_id", "text")
    scored = docs.select("doc_id", score(F.col("text"), train(docs)).alias("score"))
    return scored.select("doc_id", "score", (F.col("score") >= GOOD_FROM).alias("keep"))
