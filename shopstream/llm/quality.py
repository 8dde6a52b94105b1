"""Quality classification without labels: a model of weak labellers, and a hashed linear scorer trained on it.

Several rules of thumb vote on each text: good, bad or no opinion. Expectation-maximisation over the counts of all vote
patterns finds how reliable each rule is and how likely each pattern is to be a good text. These posteriors are the
labels from which a linear scorer over hashed byte strings learns; it judges texts on which the rules have no opinion.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.common import documents

BUCKETS = 1 << 16
#: About this many rows are fitted.
SAMPLE_ROWS = 6000
#: Longer texts are not fitted; they are scored like all others.
SAMPLE_CHARS = 100_000
#: Texts scored below this are dropped. Good texts score well above it.
KEEP_SCORE = 0.75
ABSTAIN, BAD, GOOD = 0, 1, 2


def _vote(value: float, good: float, bad: float) -> int:
    """Good up to one bound, bad from the other one on, no opinion between them."""
    return GOOD if value <= good else BAD if value >= bad else ABSTAIN


def votes(text: str) -> list[int]:
    """The vote of each rule of thumb on a whole text."""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    n = np.bincount(data, minlength=256)
    upper, lower = int(n[65:91].sum()), int(n[97:123].sum())
    letters, digits, spaces = upper + lower + int(n[128:].sum()), int(n[48:58].sum()), int(n[9:14].sum() + n[32])
    words = max(1, spaces)
    plain = int(n[[44, 46, 39, 45, 34, 40, 41, 58, 59, 63]].sum())
    symbols = len(data) - letters - digits - spaces - plain
    lines = [line for line in text.split("\n") if line.strip()]
    repeated = 1 - len(set(lines)) / max(1, len(lines))
    tokens = text.split()
    variety = (len(set(tokens)) / len(tokens)) ** (1 / 3) if len(tokens) > 20 else 1.0
    return [
        _vote(symbols / max(1, len(data)), 0.03, 0.08),  # made of symbols
        _vote(upper / max(1, upper + lower), 0.15, 0.4),  # shouted
        _vote(n[33] / words, 0.05, 0.2),  # full of exclamation marks
        _vote(n[124] / words, 0.02, 0.1),  # cells of a table or a menu
        _vote(repeated, 0.1, 0.3),  # the same lines again and again
        _vote(1 - variety, 0.6, 0.85),  # few different words
        _vote(digits / max(1, len(data)), 0.1, 0.3),  # made of numbers
    ]


RULES = len(votes(""))


def fit_labellers(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Expectation-maximisation: the probability that a text with each vote pattern is good.

    Each rule has, for good and for bad texts, its own chances of each vote; given the class, rules are independent.
    """
    votes_of = np.eye(3)[patterns]
    good = np.clip(((patterns == GOOD).sum(axis=1) - 3 * (patterns == BAD).sum(axis=1)) / RULES, 0.02, 0.98)
    for _ in range(rounds):
        weight = np.stack([1 - good, good]) * counts
        prior = (weight.sum(axis=1) + 1) / (weight.sum() + 2)
        chance = np.einsum("cp,prv->crv", weight, votes_of) + 0.5
        chance /= chance.sum(axis=2, keepdims=True)
        log = np.log(prior)[:, None] + np.einsum("crv,prv->cp", np.log(chance), votes_of)
        good = 1 / (1 + np.exp(np.clip(log[0] - log[1], -50, 50)))
    return good


def byte_strings(text: str) -> np.ndarray:
    """Buckets of all two- and three-byte strings of a text."""
    value = np.frombuffer(b" " + text.encode("utf-8", "replace") + b" ", np.uint8).astype(np.uint32)
    two = value[:-1] | value[1:] << np.uint32(8)
    three = two[:-1] | value[2:] << np.uint32(16)
    found = np.concatenate([two ^ np.uint32(0x5BD1E995), three])
    return ((found * np.uint32(2654435761)) >> np.uint32(32 - BUCKETS.bit_length() + 1)).astype(np.int64)


@dataclass
class QualityModel:
    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        """The chance that a text is good; 0 for null and for texts of white space alone."""
        if text is None or not text.strip():
            return 0.0
        return float(1 / (1 + np.exp(-np.clip(self.weights[byte_strings(text)].mean() + self.bias, -50, 50))))


def train_scorer(texts: list[str], labels: np.ndarray, epochs: int = 15, rate: float = 60.0) -> QualityModel:
    """Logistic regression on mean hashed features, by stochastic gradient descent towards the posterior labels."""
    random = np.random.default_rng(0)
    found = [byte_strings(t) for t in texts]
    weights, bias = np.zeros(BUCKETS), 0.0
    for epoch in range(epochs):
        step = rate / (1 + epoch)
        for i in random.permutation(len(texts)):
            error = 1 / (1 + np.exp(-np.clip(weights[found[i]].mean() + bias, -50, 50))) - labels[i]
            if abs(error) > 0.01:
                np.subtract.at(weights, found[i], step * error / len(found[i]))
                bias -= 0.01 * error
    return QualityModel(weights.astype(np.float32), bias)


def fit(docs: DataFrame) -> QualityModel:
    """Fit the labellers on the vote counts of all texts, and the scorer on a bounded sample of them."""

    @F.pandas_udf("int")
    def pattern(texts: pd.Series) -> pd.Series:
        return pd.Series([int("".join(map(str, votes(t))), 3) for t in texts])

    texts = docs.select("text").where("trim(text) != ''")
    counted = texts.groupBy(pattern("text")).count().collect()  # at most a row for each of 3 ** RULES patterns
    if not counted:
        return QualityModel(np.zeros(BUCKETS), 0.0)
    codes, counts = np.array(counted, np.int64).T
    good = fit_labellers(codes[:, None] // 3 ** np.arange(RULES)[::-1] % 3, counts)
    posterior = dict(zip(codes.tolist(), good.tolist()))
    share = F.pmod(F.xxhash64("text", F.lit(11)), F.lit(1 << 20)) / (1 << 20)
    sample = texts.where((share < SAMPLE_ROWS / counts.sum()) & (F.length("text") <= SAMPLE_CHARS)).dropDuplicates()
    rows = sorted(r.text for r in sample.collect())
    return train_scorer(rows, np.array([posterior[int("".join(map(str, votes(t))), 3)] for t in rows]))


def score(text: Column, model: QualityModel, spark: SparkSession) -> Column:
    """The quality score of a text column, from 0 to 1. Null and blank texts get 0; equal texts get equal scores."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t) for t in texts], dtype=float)

    return scored(text)


def quality_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents and say which to keep."""
    docs = documents(spark, data_dir)
    scored = docs.select("doc_id", score(F.col("text"), fit(docs), spark).alias("score"))
    return scored.withColumn("kept", F.col("score") >= KEEP_SCORE)
