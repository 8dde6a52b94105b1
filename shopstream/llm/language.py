"""Language identification: averaged hashed subword embeddings under a linear softmax, with calibrated rejection.

A text's subwords are the three- and four-byte strings of its words, word ends included. Each hashes to an embedding;
their mean goes through a linear softmax. Both are fitted with numpy by stochastic gradient descent on a bounded
sample of labelled rows. Rows that training leaves out calibrate the rest: a temperature makes scores match how often
predictions are right, and texts are rejected that score lower than nearly all of those rows, or that hold many more
subwords never seen in training, as texts in an unknown language do even where their score is high.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.common import documents

BUCKETS = 1 << 16
DIMENSIONS = 16
#: About this many labelled rows are fitted, shared out evenly over the languages.
SAMPLE_ROWS = 6000
#: Of longer texts a stretch of this length is fitted. Whole texts are predicted.
SAMPLE_CHARS = 100_000
#: Share of the calibration rows, some of them odd, that doesn't count for what is usual.
UNUSUAL_SHARE = 0.005
#: Known texts may have up to this many times the usual number of new subwords.
NEW_SUBWORDS = 3.0
#: Names, links and numbers are new however much was learnt, so at least this share of the subwords is expected to be.
LEAST_NEW_SHARE = 0.01
UNDETERMINED = "und"

#: ASCII letters become lower case, other ASCII characters a space.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256)
)


def subwords(text: str) -> np.ndarray:
    """Buckets of the three- and four-byte strings of all words; a word's ends count as a space."""
    data = np.frombuffer(b" " + text.encode("utf-8", "replace").translate(WORD_BYTES) + b"  ", np.uint8)
    inner = data != 32
    value = data.astype(np.uint32)
    three = value[:-2] | value[1:-1] << np.uint32(8) | value[2:] << np.uint32(16)
    four = three[:-1] | value[3:] << np.uint32(24)
    found = np.concatenate([three[inner[1:-1]], four[inner[1:-2] & inner[2:-1]] ^ np.uint32(0x5BD1E995)])
    return ((found * np.uint32(2654435761)) >> np.uint32(32 - BUCKETS.bit_length() + 1)).astype(np.int64)


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


@dataclass
class LanguageModel:
    languages: list[str]
    logits: np.ndarray  # a row for each bucket: its embedding through the linear layer, over the temperature
    bias: np.ndarray
    threshold: float
    seen: np.ndarray  # for each bucket whether training saw it
    new_share: float = 1.0  # of the subwords of known texts
    most_new: float = np.inf

    def newness(self, found: np.ndarray) -> float:
        """How many new subwords a text has against the number expected, which chance lets vary in short texts."""
        expected = self.new_share * len(found)
        return float((~self.seen[found]).sum() / (expected + 2 * np.sqrt(expected) + 2))

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """The language, its score and whether it is accepted; ``und``, 0 and no for null and texts without a letter."""
        if not has_letter(text) or not self.languages:
            return UNDETERMINED, 0.0, False
        found = subwords(text)
        scores = _softmax((self.logits[found].mean(axis=0) if len(found) else 0) + self.bias)
        score = float(scores.max())
        return self.languages[scores.argmax()], score, score >= self.threshold and self.newness(found) <= self.most_new


def _excerpts(texts: list[str], random: np.random.Generator) -> list[np.ndarray]:
    """Subwords of a stretch of each text, from a few words to several hundred, so that short texts are learnt too."""
    found = []
    for text in texts:
        buckets, most = subwords(text), int(10 ** random.uniform(0.8, 2.8))
        start = int(random.integers(0, max(1, len(buckets) // 2 - most)))
        half = len(buckets) // 2
        found.append(np.concatenate([buckets[start : start + most], buckets[half + start : half + start + most]]))
    return found


def train(texts: list[str], labels: list[str], epochs: int = 6, rate: float = 2.0, seed: int = 0) -> LanguageModel:
    """Fit on texts and their languages, one in five of them kept for calibration."""
    rows = [(t, y) for t, y in zip(texts, labels) if has_letter(t)]
    languages = sorted({y for _, y in rows})
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros(0), 0.0, np.zeros(BUCKETS, bool))
    random = np.random.default_rng(seed)
    rows = [rows[i] for i in random.permutation(len(rows))]
    kept_out = rows[: len(rows) // 5] or rows
    rows = rows[len(rows) // 5 :]
    target = np.array([languages.index(y) for _, y in rows])
    embedding = random.normal(0, 0.05, (BUCKETS, DIMENSIONS)).astype(np.float32)
    weights, bias = random.normal(0, 0.3, (DIMENSIONS, len(languages))), np.zeros(len(languages))
    steps = epochs * -(-len(rows) // 32)
    for epoch in range(epochs):
        excerpts = _excerpts([t for t, _ in rows], random)
        order = random.permutation(len(rows))
        for k, at in enumerate(range(0, len(rows), 32)):
            batch = [i for i in order[at : at + 32] if len(excerpts[i])]
            if not batch:
                continue
            step = rate * (1 - (epoch * steps // epochs + k) / (steps + 1))
            sizes = np.array([len(excerpts[i]) for i in batch])
            buckets = np.concatenate([excerpts[i] for i in batch])
            starts = np.cumsum(sizes) - sizes
            mean = np.add.reduceat(embedding[buckets], starts, axis=0) / sizes[:, None]
            error = _softmax(mean @ weights + bias)
            error[np.arange(len(batch)), target[batch]] -= 1
            back = (error @ weights.T / sizes[:, None]).astype(np.float32)
            np.add.at(embedding, buckets, -step * np.repeat(back, sizes, axis=0))
            weights -= step / len(batch) * mean.T @ error
            bias -= step / len(batch) * error.sum(axis=0)
    seen = np.zeros(BUCKETS, bool)
    for text, _ in rows:
        seen[subwords(text)] = True
    model = LanguageModel(languages, (embedding @ weights).astype(np.float32), bias, 0.0, seen)
    return calibrate(model, *zip(*kept_out))


def calibrate(model: LanguageModel, texts: list[str], labels: list[str]) -> LanguageModel:
    """Fit the temperature to the rows' likelihood, and the bounds of scores and new subwords to what is usual in them."""
    found = [subwords(t) for t in texts]
    raw = np.array([model.logits[b].mean(axis=0) + model.bias if len(b) else model.bias for b in found])
    target = np.array([model.languages.index(y) for y in labels])
    rows = np.arange(len(target))

    def loss(temperature: float) -> float:
        return -np.log(np.maximum(_softmax(raw / temperature)[rows, target], 1e-12)).mean()

    best = min(np.geomspace(0.25, 8, 41), key=loss)
    threshold = min(0.5, float(np.quantile(_softmax(raw / best).max(axis=1), UNUSUAL_SHARE)))
    new_share = max(LEAST_NEW_SHARE, sum(int((~model.seen[b]).sum()) for b in found) / max(1, sum(map(len, found))))
    model = LanguageModel(model.languages, (model.logits / best).astype(np.float32), model.bias / best, threshold, model.seen, new_share)
    usual = np.quantile([model.newness(b) for b in found], 1 - UNUSUAL_SHARE)
    return replace(model, most_new=NEW_SUBWORDS * max(1.0, float(usual)))


def fit(labelled: DataFrame) -> LanguageModel:
    """Train on ``text`` and ``lang`` of a bounded sample, drawn by a hash of the text. Null labels are left out."""
    rows = labelled.select("text", "lang").where("lang is not null and text is not null")
    counts = dict(rows.groupBy("lang").count().collect())  # a row for each language
    each = SAMPLE_ROWS / max(1, len(counts))
    share = F.pmod(F.xxhash64("text", F.lit(7)), F.lit(1 << 20)) / (1 << 20)
    keep = F.lit(False)
    for language, n in counts.items():
        keep = keep | ((F.col("lang") == language) & (share < each / n))
    start = F.pmod(F.xxhash64("text"), F.greatest(F.lit(1), F.length("text") - SAMPLE_CHARS + 1)) + 1
    stretch = F.col("text").substr(start.cast("int"), F.lit(SAMPLE_CHARS))
    sample = sorted(map(tuple, rows.where(keep).select(stretch, "lang").dropDuplicates().collect()))
    return train([t for t, _ in sample], [y for _, y in sample])


def identify(text: Column, model: LanguageModel, spark: SparkSession) -> Column:
    """A struct of ``lang_pred``, ``score`` and ``accepted`` for a text column.

    Null texts and texts without a letter are ``und`` with score 0 and are rejected. Whole texts are read, however
    long. Equal texts get equal results.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, accepted boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang_pred", "score", "accepted"])

    return predict(text)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: one in five, by a checksum of its id."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def language_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of all documents with a model that the held-out fifth of them had no part in."""
    docs = documents(spark, data_dir)
    model = fit(docs.where(~held_out(F.col("doc_id"))))
    rows = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), identify(F.col("text"), model, spark).alias("x"))
    return rows.select("doc_id", "held_out", "x.*")
