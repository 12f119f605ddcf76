"""Round trips of the document sources and sinks."""

import os

import pyarrow as pa
from pyspark.sql import functions as F

from forkcast.sources.derived import BATCH_ROWS, materialize
from forkcast.sources.documents import (append_pages, read_labels, read_region_codes, write_labels,
                                        write_region_codes)
from forkcast.sources.tables import read_json_lines, write_json_lines


def test_region_codes_round_trip(spark, out_dir):
    # Made-up areas and codes.
    rows = spark.createDataFrame([("A, XX", "00002"), ("A, XX", "00001"), ("A, XX", "00002"), ("B, YY", "00009")],
                                 "area string, zip_code string")
    path = write_region_codes(rows, os.path.join(out_dir, "codes"))
    back = {(r["region"], r["code"], r["position"]) for r in read_region_codes(spark, path).collect()}
    assert back == {("A, XX", "00001", 1), ("A, XX", "00002", 2), ("B, YY", "00009", 1)}


def test_labels_round_trip(spark, out_dir):
    d = spark.createDataFrame([(f"key{i}", i) for i in range(25)], "key string, id int")
    path = write_labels(d, os.path.join(out_dir, "labels"))
    assert sorted(map(tuple, read_labels(spark, path).collect())) == sorted(map(tuple, d.collect()))


def test_json_lines_round_trip(spark, out_dir):
    d = spark.createDataFrame([("u", "i", 4), ("v", None, 5)], "user_key string, biz_key string, stars int")
    path = write_json_lines(d, os.path.join(out_dir, "j"))
    back = read_json_lines(spark, path, d.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, d.collect()), key=str)


def test_append_pages(spark, sf_dir, out_dir):
    pages = spark.read.parquet(os.path.join(sf_dir, "review_pages.parquet")).limit(3)
    arch = os.path.join(out_dir, "archive")
    append_pages(pages, arch)
    assert append_pages(pages, arch).count() == 6
    assert append_pages(pages.where(F.lit(False)), arch).count() == 6


def test_derived_tables_reach_python_in_small_batches(spark, tmp_path):
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": [batch.num_rows]})

    table = materialize(spark, "batch_sizes", [str(tmp_path)], lambda: spark.range(0, 3000, 1, 1).mapInArrow(sizes, "n long"))
    counts = [r.n for r in table.collect()]
    assert sum(counts) == 3000 and max(counts) <= BATCH_ROWS
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == before
