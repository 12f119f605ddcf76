"""Toxicity scores from non-negative positive-unlabelled learning.

Only confirmed toxic texts are taken as labelled; everything else is
unlabelled text that hides more of them. The classifier minimises a risk that
corrects for this with the class prior (the share of toxic texts), and never
lets the estimated risk on clean text drop below zero, which is what would
make it memorise the unlabelled texts.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkcast.llm.columns import add_fields, in_fold, keyed_sample, text_function
from forkcast.llm.textarrays import Words, slices

_BUCKETS = 1 << 18
_PREFIXES = (3, 4, 5, 6, 7, 8)
_ENTRIES = 1 << 19  # entries of the training table multiplied at once


@dataclass
class ToxicityModel:
    """Weight of each hashed word and word beginning, and the intercept."""

    weights: np.ndarray
    intercept: float


def _features(words: Words) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per kind of feature, (word index, bucket): each whole word and its
    beginnings of three to eight letters."""
    size, length = np.uint64(_BUCKETS), words.end - words.start
    out = [(np.arange(len(words)), (words.hash(words.start, words.end) % size).astype(np.int64))]
    for n in _PREFIXES:
        long = np.flatnonzero(length > n)
        start = words.start[long]
        out.append((long, ((words.hash(start, start + n) + np.uint64(n)) % size).astype(np.int64)))
    return out


def _counts(texts: list[str], held: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sparse rows (text, bucket, value) of the ``held`` buckets (default: all);
    a value is occurrences / sqrt(words)."""
    rows, buckets, values = [], [], []
    for a, b in slices(texts):
        words = Words(texts[a:b])
        size = np.bincount(words.text, minlength=b - a)
        found = _features(words)
        key = np.concatenate([words.text[word] * _BUCKETS + bucket for word, bucket in found])
        key, times = np.unique(key, return_counts=True)
        if held is not None:
            keep = held[key % _BUCKETS]
            key, times = key[keep], times[keep]
        row = key // _BUCKETS
        rows.append((row + a).astype(np.int32))
        buckets.append((key % _BUCKETS).astype(np.int32))
        values.append((times / np.sqrt(np.maximum(size[row], 1))).astype(np.float32))
    return np.concatenate(rows), np.concatenate(buckets), np.concatenate(values)


def _product(into: np.ndarray, value: np.ndarray, other: np.ndarray, vector: np.ndarray, size: int) -> np.ndarray:
    """Product of a vector and the sparse table with ``value`` at (into, other)."""
    total = np.zeros(size)
    for i in range(0, len(value), _ENTRIES):
        part = slice(i, i + _ENTRIES)
        total += np.bincount(into[part], value[part] * vector[other[part]], size)
    return total


def train_toxicity_model(toxic: list[str], unlabelled: list[str], prior: float, steps: int = 120,
                         penalty: float = 2e-4, least_texts: int = 3) -> ToxicityModel:
    """Fit a logistic classifier by Adam on the non-negative risk.

    With p the prior, the risk is p R+(toxic) + max(0, R-(unlabelled) - p R-(toxic)).
    While the second term is negative, a step raises it instead. Without toxic
    or unlabelled texts every score is the prior.
    """
    if not toxic or not unlabelled or not 0 < prior < 1:
        p = min(max(prior, 1e-6), 1 - 1e-6)
        return ToxicityModel(np.zeros(_BUCKETS, np.float32), float(np.log(p / (1 - p))))
    n_pos, n = len(toxic), len(toxic) + len(unlabelled)
    row, bucket, value = _counts(toxic)
    # Only what several toxic texts hold can speak for toxicity.
    held = np.bincount(bucket, minlength=_BUCKETS) >= least_texts
    keep = held[bucket]
    other_row, other_bucket, other_value = _counts(unlabelled, held)
    row = np.concatenate([row[keep], other_row + np.int32(n_pos)])
    bucket, value = np.concatenate([bucket[keep], other_bucket]), np.concatenate([value[keep], other_value])
    used = np.flatnonzero(held)
    column = (np.cumsum(held) - 1).astype(np.int32)[bucket]
    w = np.zeros(len(used) + 1)
    first, second = np.zeros_like(w), np.zeros_like(w)
    pos = np.arange(n) < n_pos
    for i in range(1, steps + 1):
        z = np.clip(_product(row, value, column, w, n) + w[-1], -30, 30)
        s = 1 / (1 + np.exp(-z))
        clean_risk = np.log1p(np.exp(z))
        if clean_risk[~pos].mean() >= prior * clean_risk[pos].mean():
            slope = np.where(pos, -prior / n_pos, s / (n - n_pos))
        else:
            slope = np.where(pos, prior * s / n_pos, -s / (n - n_pos))
        g = np.append(_product(column, value, row, slope, len(used)) + penalty * w[:-1], slope.sum())
        first, second = 0.9 * first + 0.1 * g, 0.99 * second + 0.01 * g * g
        w -= 0.05 * (first / (1 - 0.9 ** i)) / (np.sqrt(second / (1 - 0.99 ** i)) + 1e-8)
    weights = np.zeros(_BUCKETS, np.float32)
    weights[used] = w[:-1]
    return ToxicityModel(weights, float(w[-1]))


def fit_toxicity_model(docs: DataFrame, toxic_keys: DataFrame, prior: float, text: str = "text",
                       key: str = "doc_id", toxic_texts: int = 1500, unlabelled_texts: int = 4000,
                       seed: int = 11) -> ToxicityModel:
    """Fit on a bounded sample: about ``toxic_texts`` of the documents whose key
    is in ``toxic_keys``, and about ``unlabelled_texts`` of all ``docs``."""
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where("text is not null")
    keys = toxic_keys.select(F.col(key).alias("key")).distinct()
    n_toxic, n_rows = max(keys.count(), 1), max(rows.count(), 1)
    toxic = keyed_sample(rows.join(keys, "key", "left_semi"), "key", toxic_texts / n_toxic, seed)
    other = keyed_sample(rows, "key", unlabelled_texts / n_rows, seed + 1)
    texts = [frame.select("key", "text").toPandas().sort_values(["key", "text"])["text"].tolist()
             for frame in (toxic, other)]
    return train_toxicity_model(*texts, prior=prior)


def score_texts(model: ToxicityModel, texts: list[str]) -> np.ndarray:
    """Probability of toxicity of each text, read whole."""
    out = []
    for a, b in slices(texts):
        words = Words(texts[a:b])
        total = np.zeros(len(words))
        for word, bucket in _features(words):
            total[word] += model.weights[bucket]
        size = np.bincount(words.text, minlength=b - a)
        z = np.bincount(words.text, total, b - a) / np.sqrt(np.maximum(size, 1)) + model.intercept
        out.append(1 / (1 + np.exp(-np.clip(z, -30, 30))))
    return np.concatenate(out) if out else np.zeros(0)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Adds score (0 to 1) and predicted (1 from a score of 0.5 on).

    A null or empty text, or one without letters, gets the score of a text
    without evidence. Existing columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(texts: list[str]) -> list[np.ndarray]:
        score = score_texts(shared.value, texts)
        return [score, (score >= 0.5).astype(np.int32)]

    rate = text_function(compute, [("score", "double", pa.float64()), ("predicted", "int", pa.int32())])
    return add_fields(docs, rate(F.col(text)), ["score", "predicted"])


def fit_from_labels(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on documents and their labels (doc_id, toxic); the prior is the share
    of toxic ones among the labelled. A document labelled both ways is toxic."""
    marked = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    prior = marked.agg(F.avg((F.col("toxic") == 1).cast("double"))).first()[0] or 0.0
    return fit_toxicity_model(docs, marked.where("toxic = 1"), prior)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from four fifths of them.

    A fifth of the documents, by key hash, is held out of training, labels and
    texts alike. Returns doc_id, held_out, score and predicted.
    """
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet")).select("doc_id", "text")
    labels = spark.read.parquet(os.path.join(data_dir, "labels.parquet"))
    held_out = in_fold("doc_id", 5, 0)
    model = fit_from_labels(docs.where(~held_out), labels.where(~held_out))
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
