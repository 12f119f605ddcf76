"""Text quality by a vote of the most similar labelled texts.

A text is described by the shape of its characters (case, symbols, line ends),
by how its words repeat and by the words themselves. A singular value
decomposition of a labelled sample turns these counts into a short latent
vector. Every document is then compared with all labelled vectors, block by
block, and the nearest ones vote with their cosine as weight.
"""

from __future__ import annotations

import os
import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkcast.llm.columns import ROWS_AT_ONCE, add_fields, in_fold, keyed_sample, text_function
from forkcast.llm.textarrays import Words, mix, rolling_hash

_SHAPES, _REPEATS, _WORDS, _LENGTHS = 1024, 8, 1024, 32
_EDGES = np.cumsum([0, _SHAPES, _REPEATS, _WORDS, _LENGTHS])
_WEIGHTS = 1.0, 1.0, 0.3, 0.2  # how much each kind of feature counts in a text's vector
_UPPER, _LOWER, _DIGIT, _BLANK, _SYMBOL = range(5)
_WINDOW = 400_000


@dataclass
class QualityModel:
    """The projection to latent vectors, the labelled vectors and their labels.

    ``votes`` holds how many labelled texts each sampled one stands for.
    """

    projection: np.ndarray
    vectors: np.ndarray
    good: np.ndarray
    votes: np.ndarray
    neighbours: int


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """For each code point its kind; each symbol and line end is a kind of its own."""
    kinds = np.arange(sys.maxunicode + 1) + _SYMBOL
    known = {"Lu": _UPPER, "Lt": _UPPER, "Nd": _DIGIT, "Zs": _BLANK}
    for i in range(sys.maxunicode + 1):
        category = unicodedata.category(chr(i))
        if category in known or category[0] in "LM":
            kinds[i] = known.get(category, _LOWER)
    kinds[9] = _BLANK
    return kinds


def _windows(texts: list[str]) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Whole texts in windows of bounded size: (text indices, passages)."""
    at, parts, size = [], [], 0
    for i, text in enumerate(texts):
        for begin in range(0, len(text), _WINDOW):
            part = text[begin:begin + _WINDOW]
            if size and size + len(part) > _WINDOW:
                yield np.array(at), parts
                at, parts, size = [], [], 0
            at.append(i)
            parts.append(part)
            size += len(part)
    if parts:
        yield np.array(at), parts


def _shapes(parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(passage, bucket) of each run of three character kinds; letters, digits
    and blanks in a row count as one."""
    points = np.frombuffer("\n".join(parts).encode("utf-32-le", "surrogatepass"), np.uint32)
    part = np.repeat(np.arange(len(parts)), [len(p) + 1 for p in parts])[:len(points)]
    kind = _kinds()[points]
    kept = np.flatnonzero(np.append(True, kind[1:] != kind[:-1]) | (kind > _SYMBOL))
    runs = rolling_hash(mix(kind[kept].astype(np.uint64)), 3)
    return part[kept][:len(runs)], (runs % np.uint64(_SHAPES)).astype(np.int64)


def text_features(texts: list[str]) -> np.ndarray:
    """One row per text, read whole: each kind of feature scaled to its weight."""
    counts = np.zeros((len(texts), _EDGES[-1]), np.float32)
    for at, parts in _windows(texts):
        found = [_shapes(parts)]
        words = Words(parts, digits=True)
        word = words.hash(words.start, words.end)
        for back in range(1, _REPEATS):
            same = np.flatnonzero((word[back:] == word[:-back]) & (words.text[back:] == words.text[:-back])) if len(word) > back else []
            found.append((words.text[same], np.full(len(same), _EDGES[1] + back)))
        found.append((words.text, np.full(len(word), _EDGES[1])))
        found.append((words.text, _EDGES[2] + (word % np.uint64(_WORDS)).astype(np.int64)))
        part, bucket = (np.concatenate(x) for x in zip(*found, strict=True))
        seen = np.bincount(part * _EDGES[-1] + bucket, minlength=len(parts) * _EDGES[-1])
        np.add.at(counts, at, seen.reshape(len(parts), -1))
    length = np.array([len(t).bit_length() for t in texts], np.int64)
    counts[np.arange(len(texts)), _EDGES[3] + np.minimum(length, _LENGTHS - 1)] = 1
    np.sqrt(counts, out=counts)
    for a, b, weight in zip(_EDGES[:-1], _EDGES[1:], _WEIGHTS, strict=True):
        norm = np.linalg.norm(counts[:, a:b], axis=1, keepdims=True)
        counts[:, a:b] *= weight / np.maximum(norm, 1e-9)
    return counts


def train_quality_model(features: np.ndarray, good: np.ndarray, votes: np.ndarray, size: int = 64,
                        neighbours: int = 15) -> QualityModel:
    """Latent vectors of ``size`` dimensions from the features of labelled texts."""
    if not len(features):
        return QualityModel(np.zeros((_EDGES[-1], 1), np.float32), np.zeros((0, 1), np.float32), good, votes, neighbours)
    weighted = features * np.sqrt(votes / votes.mean())[:, None]
    _, axes = np.linalg.eigh((weighted.T @ weighted).astype(np.float64))
    projection = axes[:, ::-1][:, :size].astype(np.float32)
    return QualityModel(projection, _unit(features @ projection), good.astype(np.float64), votes.astype(np.float64), neighbours)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def score_texts(model: QualityModel, texts: list[str]) -> np.ndarray:
    """The share of good labels among each text's nearest labelled texts, by
    weight; 0.5 if nothing is labelled."""
    if not len(model.vectors):
        return np.full(len(texts), 0.5)
    near = _unit(text_features(texts) @ model.projection) @ model.vectors.T
    k = min(model.neighbours, near.shape[1])
    best = np.argpartition(-near, k - 1, axis=1)[:, :k]
    weight = np.maximum(np.take_along_axis(near, best, 1), 1e-6).astype(np.float64) ** 8 * model.votes[best]
    return np.clip((weight * model.good[best]).sum(1) / weight.sum(1), 0, 1)


def fit_quality_model(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id",
                      label: str = "quality", most: int = 2000) -> QualityModel:
    """Fit on about ``most`` labelled texts of each label (1 good, 0 poor).

    A document labelled both ways counts as poor; null labels and null texts
    are left out. Texts become feature vectors in tasks, and only those reach
    the driver.
    """
    marked = (labels.select(F.col(key).alias("key"), F.col(label).alias("good")).where("key is not null and good in (0, 1)")
              .groupBy("key").agg(F.min("good").cast("int").alias("good")))
    sizes = {row.good: row["count"] for row in marked.groupBy("good").count().collect()}
    share = F.when(F.col("good") == 1, most / max(sizes.get(1, 0), 1)).otherwise(most / max(sizes.get(0, 0), 1))
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where("text is not null")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(i, ROWS_AT_ONCE)
                vectors = text_features(part.column("text").to_pylist()).astype(np.float16)
                yield pa.RecordBatch.from_arrays([part.column("key").cast(pa.string()), part.column("good"),
                                                  pa.array([v.tobytes() for v in vectors], pa.binary())],
                                                 names=["key", "good", "vector"])

    # About ``most`` keys of each label, so they fit in every task.
    drawn = keyed_sample(marked, "key", share, seed=5)
    found = sorted(rows.join(F.broadcast(drawn), "key").mapInArrow(describe, "key string, good int, vector binary").collect())
    features = np.frombuffer(b"".join([row.vector for row in found]), np.float16).reshape(-1, _EDGES[-1]).astype(np.float32)
    good = np.array([row.good for row in found], np.int64)
    drawn_of = np.maximum(np.bincount(good, minlength=2), 1)
    votes = np.array([sizes.get(0, 0), sizes.get(1, 0)]) / drawn_of
    return train_quality_model(features, good, votes[good])


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """Adds score (0 to 1, higher for better texts) and predicted (1 from a score
    of 0.5 on). A null text is read as an empty one, which is judged by the
    shortest labelled texts. Existing columns of these names are replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(texts: list[str]) -> list[np.ndarray]:
        score = score_texts(shared.value, texts)
        return [score, (score >= 0.5).astype(np.int32)]

    rate = text_function(compute, [("score", "double", pa.float64()), ("predicted", "int", pa.int32())])
    return add_fields(docs, rate(F.col(f"`{text}`")), ["score", "predicted"])


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from two thirds of them.

    A third of the documents, by key hash, is held out of training. Returns
    doc_id, held_out, score and predicted.
    """
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet")).select("doc_id", "text")
    labels = spark.read.parquet(os.path.join(data_dir, "labels.parquet"))
    held_out = in_fold("doc_id", 3, 1)
    model = fit_quality_model(docs.where(~held_out), labels.where(~held_out))
    return score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
