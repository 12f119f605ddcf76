import pytest
from pyspark.sql import functions as F

from forkcast.plans import archive as A
from forkcast.plans import catalog as C
from forkcast.plans import evaluation as E
from forkcast.plans import ratings as Ra
from tests.pages_oracle import facts_con
from tests.test_page_jobs import _check


WRITING = [
    (C.ingest_search_catalog, C.INGEST_SEARCH_CATALOG_SQL),
    (Ra.build_page_ratings, Ra.BUILD_PAGE_RATINGS_SQL),
    (Ra.build_review_ratings, Ra.BUILD_REVIEW_RATINGS_SQL),
    (A.repair_page_archive, A.REPAIR_PAGE_ARCHIVE_SQL),
    (A.plan_page_crawl, A.PLAN_PAGE_CRAWL_SQL),
]


@pytest.mark.parametrize("job,sql", WRITING, ids=[c[0].__name__ for c in WRITING])
def test_writing_job_matches_sql(spark, sf_dir, odd_dir, out_dir, job, sql):
    for i, d in enumerate((sf_dir, odd_dir)):
        _check(job(spark, d, f"{out_dir}/{i}"), facts_con(d), sql)


def test_audit_matches_page_loop(spark, sf_dir, odd_dir):
    for d in (sf_dir, odd_dir):
        _check(A.audit_review_pages(spark, d), facts_con(d), "SELECT * FROM page_audit")


def test_baseline_bias_rows(spark, sf_dir):
    got = E.baseline_report(spark, sf_dir)
    _check(got.where(F.col("baseline") == "bias"), facts_con(sf_dir), E.BASELINE_BIAS_ROWS_SQL, tol=1e-9)
    naive = {r["part"]: r for r in got.where(F.col("baseline") == "naive").collect()}
    assert set(naive) == {"train", "test"}
