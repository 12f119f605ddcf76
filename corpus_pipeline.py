"""A training corpus from raw documents, in five stages.

Each stage takes (spark, docs, data_dir) and returns a DataFrame. ``run`` hands every
stage's result, as a table in the shared folder, to the next one, so a lost
executor never costs more than one stage. Stages that read texts in Python store
their result themselves, with few texts in a worker at a time.

``docs`` may have any columns besides doc_id, text and source; whatever their
names, stages hand them on unchanged. A null text counts as an empty one: it isn't
toxic, but has no language. Rows equal in every column are near-duplicates of
each other. An empty table stays empty.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkcast.llm.columns import stored
from forkcast.llm.language import UNDETERMINED, fit_language_model, identify_languages
from forkcast.llm.mixture import mix_sources, repeat_rows
from forkcast.llm.near_duplicates import keep_one_per_group
from forkcast.llm.pieces import default_model, encode_pieces
from forkcast.llm.toxicity import fit_from_labels, score_toxicity

LEAST_LANGUAGE_SHARE = 0.4


def _packed(docs: DataFrame) -> DataFrame:
    """What the operators read, and all other columns in one, so that no name
    clashes with a column that an operator adds."""
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    return docs.select("doc_id", "source", "text", others.alias("others"))


def _unpacked(packed: DataFrame, columns: list[str]) -> DataFrame:
    return packed.select(*[F.col("text") if c == "text" else F.col("others").getField(c).alias(c) for c in columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the labels, doesn't call toxic."""
    labels = spark.read.parquet(os.path.join(data_dir, "labels.parquet"))
    scored = score_toxicity(_packed(docs), fit_from_labels(docs, labels))
    return stored(_unpacked(scored.where("predicted = 0"), docs.columns), "corpus_toxicity")


def keep_known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a learned language: those without letters, or in which no
    language has at least two fifths of the words, go."""
    found = identify_languages(_packed(docs), fit_language_model(docs))
    known = (found.lang_pred != UNDETERMINED) & (found.score >= LEAST_LANGUAGE_SHARE)
    return stored(_unpacked(found.where(known), docs.columns), "corpus_language")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return _unpacked(keep_one_per_group(_packed(docs)), docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for."""
    return _unpacked(repeat_rows(mix_sources(_packed(docs))), docs.columns)


def segment(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with their sampled piece ids."""
    return stored(encode_pieces(docs, default_model()), "corpus_pieces")


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_known_language),
    ("near_duplicates", drop_near_duplicates),
    ("mixture", mix),
    ("pieces", segment),
]
STORING = [drop_toxic, keep_known_language, segment]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stages applied in order to the documents of ``data_dir``."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    for name, stage in STAGES:
        docs = stage(spark, docs, data_dir)
        if stage not in STORING:
            docs = stored(docs, f"corpus_{name}")
    return docs
