import pytest

from forkcast.plans import archive as A
from forkcast.plans import catalog as C
from tests.conftest import assert_matches_sql, duck, rows_of

CASES = [
    (C.dedup_catalog, C.DEDUP_CATALOG_SQL),
    (C.catalog_dedup_report, C.CATALOG_DEDUP_REPORT_SQL),
    (C.lookup_by_name, C.LOOKUP_BY_NAME_SQL),
    (C.region_code_rows, C.REGION_CODE_ROWS_SQL),
    (C.response_zip_counts, C.RESPONSE_ZIP_COUNTS_SQL),
    (C.pending_searches, C.PENDING_SEARCHES_SQL),
    (C.plan_catalog_searches, C.PLAN_CATALOG_SEARCHES_SQL),
    (A.archive_progress, A.ARCHIVE_PROGRESS_SQL),
    (A.items_missing_pages, A.ITEMS_MISSING_PAGES_SQL),
    (A.archive_summary, A.ARCHIVE_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, odd_dir, job, sql):
    for d in (sf_dir, odd_dir):
        assert_matches_sql(job(spark, d), d, sql)


def test_pending_searches_finds_full_last_pages(spark, data_root_dir):
    d = f"{data_root_dir}/sf0.1"
    got = rows_of(C.pending_searches(spark, d))
    expected = duck(d).execute(C.PENDING_SEARCHES_SQL).fetchall()
    assert len(got) == len(expected)


def test_dedup_catalog_is_idempotent(spark, sf_dir):
    from forkcast.operators.catalog import dedup_catalog
    from forkcast.plans.common import catalog
    once = dedup_catalog(catalog(spark, sf_dir)).drop("n_copies")
    twice = dedup_catalog(once)
    assert {r["n_copies"] for r in twice.collect()} == {1}
    assert sorted(rows_of(once)) == sorted(rows_of(twice.drop("n_copies")))


def test_ingest_search_catalog_excludes_known(spark, sf_dir, out_dir):
    got = C.ingest_search_catalog(spark, sf_dir, out_dir)
    keys = [r["biz_key"] for r in got.collect()]
    assert len(keys) == len(set(keys))
    known = {r[0] for r in duck(sf_dir).execute("SELECT biz_key FROM biz_catalog").fetchall()}
    assert not known & set(keys)
    ids = duck(sf_dir).execute(
        "WITH ok AS (SELECT body FROM search_responses WHERE status = 200 AND json_valid(body)) "
        "SELECT DISTINCT unnest(json_extract_string(body, '$.businesses[*].id')) FROM ok").fetchall()
    assert set(keys) == {i for (i,) in ids} - known


def test_region_codes_add_only_unknown_five_digit_codes(spark, sf_dir, out_dir):
    got = {r["area"]: (r["zip_codes"], r["n_new"]) for r in C.refresh_region_codes(spark, sf_dir, out_dir).collect()}
    known = duck(sf_dir).execute("SELECT area, zip_codes FROM area_codes").fetchall()
    all_known = {c for _, zs in known for c in zs}
    for area, zs in known:
        codes, n_new = got[area]
        assert codes == sorted(set(codes))
        assert set(zs) <= set(codes)
        new = set(codes) - set(zs)
        assert len(new) == n_new
        assert not new & all_known
        assert all(len(c) == 5 and c.isdigit() for c in new)


def test_repair_archive_is_idempotent(spark, sf_dir, out_dir):
    from forkcast.operators.pages import repair_archive
    from forkcast.plans.common import review_pages
    repair_archive(review_pages(spark, sf_dir)).write.parquet(f"{out_dir}/repaired")
    once = spark.read.parquet(f"{out_dir}/repaired")
    again = repair_archive(once.withColumnRenamed("page_no", "page"))
    assert sorted(rows_of(once)) == sorted(rows_of(again))
    keys = [(r[0], r[1]) for r in rows_of(once, ["biz_key", "page_no"])]
    assert len(keys) == len(set(keys)) and min(p for _, p in keys) >= 1


@pytest.mark.parametrize("shipped", [2_000_000, 0])
def test_repair_keeps_one_copy_and_leaves_html_in_place(spark, out_dir, monkeypatch, shipped):
    """Copies with equal times, missing counts and a legacy first page; stored as several files."""
    from forkcast.operators import pages as ops
    monkeypatch.setattr(ops, "ROWS_TO_SHIP", shipped)

    def html(n, text=""):
        return f'<div class="page-of-pages">Page 1 of {n}</div>{text}'

    rows = [("a", 0.0, None, 1, html(3, "old")), ("a", 1.0, None, 2, html(4, "z")), ("a", 1.0, None, 2, html(5, "y")),
            ("a", 1.0, None, 2, html(4, "z")), ("a", 2.0, None, 1, "x"), ("a", 2.0, 7, 1, "x2"), ("b", 0.0, 9, 1, html(2)),
            ("c", 2.0, None, 1, "no first page"), ("d", 1.0, None, 1, "no pager")] + [("b", float(p), 9, 1, "same") for p in range(2, 40)]
    table = spark.createDataFrame(rows, "biz_key string, page double, num_pages int, fetched_at int, html string")
    table.repartition(6).write.parquet(f"{out_dir}/pages")
    repaired = ops.repair_archive(spark.read.parquet(f"{out_dir}/pages"))
    got = {(r.biz_key, r.page_no): (r.num_pages, r.html) for r in repaired.collect()}
    expected = {("b", p): (9, "same") for p in range(2, 40)} | {
        ("a", 1): (4, html(4, "z")), ("a", 2): (4, "x"), ("b", 1): (9, html(2)), ("c", 2): (None, "no first page"),
        ("d", 1): (None, "no pager")}
    assert got == expected and repaired.count() == len(expected)
    plan = repaired._jdf.queryExecution().executedPlan().toString()
    if shipped:
        assert "Exchange hashpartitioning" not in plan
    state = {r.biz_key: (r["last"], r.declared) for r in ops.crawl_state(spark.read.parquet(f"{out_dir}/pages")).collect()}
    assert state == {"a": (2, 7), "b": (39, 9), "c": (2, None), "d": (1, None)}
