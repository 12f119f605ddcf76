"""Stages of the corpus pipeline, and the whole of it, on texts made up for the test."""

import os
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from forkcast.llm.columns import stored

EXTRA = {"score": 0.25, "size": 7, "_row": "r", "_result": True, "others": "o"}
ENGLISH = "the river runs past old houses and every morning people walk along its quiet banks to work".split()
GERMAN = "der Fluss fließt an alten Häusern vorbei und jeden Morgen gehen Leute an seinem Ufer zur Arbeit".split()
TOXIC = "blorgface snarkwit dungheap gruntling".split()


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Documents and labels: clean ones in two languages, toxic ones, a copy and odd rows."""
    rng, rows, labels = random.Random(4), [], []
    for i in range(120):
        words = rng.choices(ENGLISH if i % 2 else GERMAN, k=40)
        if i % 6 == 0:
            words[::4] = rng.choices(TOXIC, k=10)
        rows.append((i, " ".join(words), "en" if i % 2 else "de", "web" if i % 3 else None))
        labels.append((i, int(i % 6 == 0)))
    rows += [(200, rows[1][1] + " again", "en", "web"), (201, None, None, "web"), (202, "", "en", None), (203, "12 34", "de", "web")]
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame([r + tuple(EXTRA.values()) for r in rows],
                                 "doc_id long, text string, lang string, source string, "
                                 "score double, size int, _row string, _result boolean, others string")
    docs.write.parquet(os.path.join(folder, "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(os.path.join(folder, "labels.parquet"))
    return folder, spark.read.parquet(os.path.join(folder, "documents.parquet"))


def run_stage(spark, corpus, stage):
    folder, docs = corpus
    out = stage(spark, docs, folder)
    assert out.columns == docs.columns
    rows = out.collect()
    assert all(row[name] == value for row in rows for name, value in EXTRA.items())
    return [row["doc_id"] for row in rows]


def test_toxic_documents_go_and_others_stay(spark, corpus):
    assert sorted(run_stage(spark, corpus, corpus_pipeline.drop_toxic)) == \
        [i for i in range(120) if i % 6] + [200, 201, 202, 203]


def test_documents_without_a_language_go(spark, corpus):
    kept = run_stage(spark, corpus, corpus_pipeline.keep_known_language)
    assert sorted(kept) == [*range(120), 200]


def test_one_of_each_group_of_copies_stays(spark, corpus):
    kept = run_stage(spark, corpus, corpus_pipeline.drop_near_duplicates)
    assert len({1, 200} & set(kept)) == 1
    assert set(kept) | {1, 200} == {*range(120), 200, 201, 202, 203} and len(kept) == 123


def test_sources_are_mixed_to_their_targets(spark, corpus):
    kept = run_stage(spark, corpus, corpus_pipeline.mix)
    web = sum(i % 3 != 0 for i in kept if i < 120)
    assert 0.65 < web / len(kept) < 0.78  # the weights are 5 and 2
    assert max(map(kept.count, kept)) <= 3


def test_stored_tables_hand_python_few_rows_at_a_time(spark):
    def sizes(column: pa.Array) -> pa.Array:
        return pa.array([len(column)] * len(column), pa.int64())

    sizes.__annotations__ = {"column": pa.Array, "return": pa.Array}
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    table = stored(spark.range(0, 3000, 1, 1).select(F.arrow_udf(sizes, "long")("id").alias("n")), "sizes")
    assert table.agg(F.max("n")).first()[0] <= 256 and table.count() == 3000
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == before


@pytest.mark.parametrize("stage", corpus_pipeline.STORING)
def test_stages_that_read_texts_in_python_store_their_result(spark, corpus, stage):
    folder, docs = corpus
    files = stage(spark, docs, folder).inputFiles()
    assert files and not any(folder in f for f in files)


def test_pipeline_applies_all_stages(spark, corpus):
    out = corpus_pipeline.run(spark, corpus[0])
    assert {"doc_id", "text", "piece_ids", "n_pieces"} <= set(out.columns)
    kept = {row["doc_id"] for row in out.collect()}
    assert kept and all(i % 6 for i in kept if i < 120) and not kept & {201, 202, 203}
