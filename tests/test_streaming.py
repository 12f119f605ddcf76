import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from forkcast.plans.factorize import RETRAIN_WITH_EDITS_SQL
from forkcast.streaming import edits as SE
from forkcast.streaming import pages as SP
from forkcast.operators.ratings import apply_edits
from tests.conftest import assert_matches_sql
from tests.pages_oracle import pages_con
from tests.test_page_jobs import _check


def split_table(src: str, dest: str, order_col: str, parts: int) -> str:
    """Copy a table into several files in arrival order, so a stream sees many micro-batches."""
    t = pq.read_table(src).sort_by(order_col)
    os.makedirs(dest)
    step = -(-t.num_rows // parts)
    for i in range(parts):
        path = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(t.slice(i * step, step), path)
        os.utime(path, (1_500_000_000 + i, 1_500_000_000 + i))  # the file source reads in this order
    return dest


def test_rating_edit_stream_equals_batch_and_resumes(spark, sf_dir, tmp_path):
    src = split_table(os.path.join(sf_dir, "rating_edits.parquet"), str(tmp_path / "edits"), "received_at", 5)
    out = str(tmp_path / "out")
    first = SE.stream_rating_edits(spark, sf_dir, out, source=src)
    assert_matches_sql(first, sf_dir, SE.STREAM_RATING_EDITS_SQL)
    again = SE.stream_rating_edits(spark, sf_dir, out, source=src)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, first.collect()))


def test_edit_activity_stream_equals_batch(spark, sf_dir, odd_dir, tmp_path):
    for i, d in enumerate((sf_dir, odd_dir)):
        src = split_table(os.path.join(d, "rating_edits.parquet"), str(tmp_path / f"e{i}"), "received_at", 4)
        for files in (1, None):
            got = SE.stream_edit_activity(spark, d, str(tmp_path / f"o{i}-{files}"), source=src, files_per_trigger=files)
            assert_matches_sql(got, d, SE.STREAM_EDIT_ACTIVITY_SQL)


def test_edit_activity_of_unordered_files_is_whole_or_an_error(spark, sf_dir, tmp_path):
    src = split_table(os.path.join(sf_dir, "rating_edits.parquet"), str(tmp_path / "e"), "received_at", 4)
    os.utime(os.path.join(src, "part-000.parquet"), (1_600_000_000, 1_600_000_000))  # now the last to be read
    whole = SE.stream_edit_activity(spark, sf_dir, str(tmp_path / "whole"), source=src)
    assert_matches_sql(whole, sf_dir, SE.STREAM_EDIT_ACTIVITY_SQL)
    with pytest.raises(RuntimeError, match="too late"):
        SE.stream_edit_activity(spark, sf_dir, str(tmp_path / "split"), source=src, files_per_trigger=1)


def test_late_edits_of_early_batches_are_an_error(spark, sf_dir, tmp_path):
    src = split_table(os.path.join(sf_dir, "rating_edits.parquet"), str(tmp_path / "e"), "received_at", 4)
    for i, part in enumerate((3, 0, 1, 2)):  # the newest edits come first
        os.utime(os.path.join(src, f"part-{part:03d}.parquet"), (1_600_000_000 + i, 1_600_000_000 + i))
    edits = pq.read_table(src)
    newest = edits.filter(pc.equal(edits["edited_at"], pc.max(edits["edited_at"])))
    pq.write_table(newest, os.path.join(src, "part-004.parquet"))  # nothing is late in the last file
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", 2)  # one is kept
    try:
        for _ in range(2):  # starting again on the same folder doesn't hide them
            with pytest.raises(RuntimeError, match="too late"):
                SE.stream_edit_activity(spark, sf_dir, str(tmp_path / "out"), source=src, files_per_trigger=1)
    finally:
        spark.conf.unset("spark.sql.streaming.numRecentProgressUpdates")


def test_page_stream_equals_batch_and_resumes(spark, sf_dir, tmp_path):
    src = split_table(os.path.join(sf_dir, "review_pages.parquet"), str(tmp_path / "pages"), "fetched_at", 3)
    out = str(tmp_path / "out")
    con = pages_con(sf_dir)
    _check(SP.stream_page_ratings(spark, sf_dir, out, source=src, files_per_trigger=1), con, SP.STREAM_PAGE_RATINGS_SQL)
    _check(SP.stream_page_ratings(spark, sf_dir, out, source=src, files_per_trigger=1), con, SP.STREAM_PAGE_RATINGS_SQL)


def test_page_stream_reads_several_files_at_once(spark, sf_dir, tmp_path):
    src = split_table(os.path.join(sf_dir, "review_pages.parquet"), str(tmp_path / "pages"), "fetched_at", 3)
    _check(SP.stream_page_ratings(spark, sf_dir, str(tmp_path / "out"), source=src), pages_con(sf_dir), SP.STREAM_PAGE_RATINGS_SQL)
    assert len(os.listdir(tmp_path / "out" / "deltas")) == 1


def test_retrain_merge_matches_sql(spark, sf_dir, odd_dir):
    from forkcast.plans.common import page_ratings
    from forkcast.sources.tables import read_table
    for d in (sf_dir, odd_dir):
        edits = read_table(spark, d, "rating_edits").dropDuplicates(["edit_id"])
        merged = apply_edits(page_ratings(spark, d), edits)
        _check(merged, pages_con(d), RETRAIN_WITH_EDITS_SQL)
        twice = apply_edits(merged.drop("source"), edits)
        assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, merged.collect()))
