"""Jobs over the stored review-page archive: ratings, audits and crawl plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkcast.operators import pages as ops
from forkcast.plans.common import catalog, parsed_review_pages, raw_page_ratings, review_pages
from forkcast.session import new_output_dir
from forkcast.sources.tables import write_parquet


def extract_page_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One raw rating per paired author and review block of every stored page."""
    return raw_page_ratings(spark, data_dir)


def audit_review_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page row with its block counts and the extraction rules it breaks."""
    return ops.audit_pages(parsed_review_pages(spark, data_dir))


def repair_page_archive(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rewrite the archive with one-based int pages, backfilled counts, one row per page.

    The repaired archive (html kept) is written to a new folder and the
    report is read back from it.
    """
    repaired = ops.repair_archive(review_pages(spark, data_dir))
    path = write_parquet(repaired, new_output_dir(spark, "repaired_archive", out_dir))
    back = spark.read.parquet(path)
    return back.select("biz_key", "page_no", "num_pages", "fetched_at",
                       F.length("html").cast("int").alias("html_length"))


def archive_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (business, declared count): highest page, distinct pages, status."""
    pages = review_pages(spark, data_dir).select("biz_key", "page", "num_pages")
    return ops.archive_progress(pages)


def items_missing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Businesses holding fewer distinct pages than declared, with the first gap."""
    pages = review_pages(spark, data_dir).select("biz_key", "page", "num_pages")
    return ops.items_missing_pages(pages)


def archive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row crawl status of the catalog against the archive."""
    pages = review_pages(spark, data_dir).select("biz_key", "page", "num_pages")
    return ops.archive_summary(catalog(spark, data_dir).select("biz_key"), pages)


def plan_page_crawl(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Pages still to fetch for every catalog business, with request offsets.

    The crawl status counts are written beside the plan.
    """
    pages = review_pages(spark, data_dir)
    keys = catalog(spark, data_dir).select("biz_key")
    plan = ops.pending_pages(keys, pages)
    status = ops.archive_summary(keys, pages.select("biz_key", "page", "num_pages"))
    folder = new_output_dir(spark, "page_crawl", out_dir)
    write_parquet(plan, folder + "/plan")
    write_parquet(status, folder + "/status")
    return spark.read.parquet(folder + "/plan")


# Reference SQL (DuckDB) for the jobs that need no HTML parsing.

ARCHIVE_PROGRESS_SQL = """
WITH p AS (SELECT biz_key, num_pages, CASE WHEN page::INT = 0 THEN 1 ELSE page::INT END AS page_no
           FROM review_pages)
SELECT biz_key, num_pages, max(page_no) AS max_page, count(DISTINCT page_no) AS n_pages,
       CASE WHEN num_pages IS NULL THEN NULL WHEN max(page_no) < num_pages THEN 'partial'
            ELSE 'complete' END AS status
FROM p GROUP BY biz_key, num_pages
"""

ITEMS_MISSING_PAGES_SQL = """
WITH p AS (SELECT biz_key, num_pages, CASE WHEN page::INT = 0 THEN 1 ELSE page::INT END AS page_no
           FROM review_pages),
d AS (SELECT biz_key, max(num_pages) AS declared, count(DISTINCT page_no) AS n_stored FROM p GROUP BY biz_key
      HAVING max(num_pages) IS NOT NULL),
s AS (SELECT d.biz_key, d.declared, d.n_stored, g.x AS page
      FROM d, generate_series(1, d.declared) g(x) WHERE d.n_stored < d.declared),
m AS (SELECT s.* FROM s WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.biz_key = s.biz_key AND p.page_no = s.page))
SELECT biz_key, declared::INT AS declared, n_stored, count(*) AS n_missing, min(page)::INT AS first_missing
FROM m GROUP BY biz_key, declared, n_stored
"""

ARCHIVE_SUMMARY_SQL = """
WITH c AS (SELECT DISTINCT biz_key FROM biz_catalog),
a AS (SELECT biz_key, max(CASE WHEN page::INT = 0 THEN 1 ELSE page::INT END) AS last,
             max(num_pages) AS declared FROM review_pages GROUP BY biz_key),
j AS (SELECT c.biz_key, a.biz_key IS NOT NULL AS archived,
             coalesce(a.last >= a.declared, false) AS complete FROM c LEFT JOIN a USING (biz_key))
SELECT count(*) AS n_total, count(*) FILTER (WHERE archived AND NOT complete) AS n_in_progress,
       count(*) FILTER (WHERE complete) AS n_complete, count(*) FILTER (WHERE NOT complete) AS n_remaining,
       (SELECT count(*) FROM a WHERE biz_key NOT IN (SELECT biz_key FROM c)) AS n_archive_only
FROM j
"""


# Reference SQL (DuckDB) for the jobs that read pager counts, over a view
# page_pagers (biz_key, page, num_pages, fetched_at, html, pager_count).

_FIRST_PAGE_COUNTS = """
pp AS (SELECT *, CASE WHEN page::INT = 0 THEN 1 ELSE page::INT END AS page_no FROM page_pagers),
fc AS (SELECT biz_key, pager_count FROM pp WHERE page_no = 1
       QUALIFY row_number() OVER (PARTITION BY biz_key ORDER BY fetched_at DESC, html) = 1)
"""

REPAIR_PAGE_ARCHIVE_SQL = f"""
WITH {_FIRST_PAGE_COUNTS},
k AS (SELECT * FROM pp QUALIFY row_number() OVER (PARTITION BY biz_key, page_no ORDER BY fetched_at DESC, html) = 1)
SELECT k.biz_key, k.page_no, coalesce(k.num_pages, fc.pager_count) AS num_pages, k.fetched_at,
       length(k.html)::INT AS html_length
FROM k LEFT JOIN fc USING (biz_key)
"""

PLAN_PAGE_CRAWL_SQL = f"""
WITH {_FIRST_PAGE_COUNTS},
c AS (SELECT DISTINCT biz_key FROM biz_catalog),
st AS (SELECT biz_key, max(page_no) AS last, max(num_pages) AS sc FROM pp GROUP BY biz_key),
d AS (SELECT st.biz_key, st.last, coalesce(st.sc, fc.pager_count) AS declared
      FROM st LEFT JOIN fc USING (biz_key) WHERE biz_key IN (SELECT biz_key FROM c)),
todo AS (SELECT * FROM d WHERE declared > last)
SELECT biz_key, 1 AS page, 0 AS "offset", true AS first_fetch FROM c WHERE biz_key NOT IN (SELECT biz_key FROM st)
UNION ALL
SELECT todo.biz_key, g.x::INT AS page, (20 * (g.x - 1))::INT AS "offset", false AS first_fetch
FROM todo, generate_series((todo.last + 1)::BIGINT, todo.declared::BIGINT) g(x)
"""
