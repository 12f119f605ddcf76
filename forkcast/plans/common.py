"""Inputs shared by the jobs: stored tables and the page rating table R.

R is the extracted page ratings reduced to one row per (user_key, biz_key)
with the highest stars. Most model, evaluation and visitor jobs start from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkcast.operators.catalog import dedup_catalog
from forkcast.operators import pages as page_ops
from forkcast.operators.pages import extract_ratings, parsed_pages, reduce_ratings
from forkcast.sources import review_html
from forkcast.session import table_path
from forkcast.sources.derived import materialize
from forkcast.sources.tables import read_table


# The modules whose code decides what the derived page tables hold.
PAGE_CODE = (review_html, page_ops)


def review_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "review_pages")


def parsed_review_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parsed record of every stored page row (html dropped).

    Reading the pages is the one expensive step of the page jobs, so the
    parsed records are kept as a derived table in the shared folder, keyed
    by the page files' fingerprint and the reader's code: the archive is
    parsed once per version, and every job after that (extraction, audit,
    rating tables) reads the stored records.
    """
    return materialize(spark, "parsed_pages", [table_path(data_dir, "review_pages")],
                       lambda: parsed_pages(review_pages(spark, data_dir)), code=PAGE_CODE)


def raw_page_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every extracted rating of every stored page row (copies included)."""
    return extract_ratings(parsed_review_pages(spark, data_dir))


def page_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """R: (user_key, biz_key, stars), one row per pair with the highest stars,
    kept as a derived table next to the extraction it reduces."""
    return materialize(spark, "page_ratings", [table_path(data_dir, "review_pages")],
                       lambda: reduce_ratings(raw_page_ratings(spark, data_dir)), code=PAGE_CODE)


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "biz_catalog")


def catalog_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated catalog: one record per biz_key."""
    return dedup_catalog(catalog(spark, data_dir))


def catalog_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_records(spark, data_dir).select("biz_key", "name")


def ext_reviews(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, data_dir, "ext_reviews", columns)


def side_union(user_df: DataFrame, item_df: DataFrame, user_col: str, item_col: str) -> DataFrame:
    """Stack per-user and per-item tables as (side, key, ...)."""
    u = user_df.withColumnRenamed(user_col, "key").withColumn("side", F.lit("user"))
    i = item_df.withColumnRenamed(item_col, "key").withColumn("side", F.lit("item"))
    return u.unionByName(i)


# Reference SQL building blocks (DuckDB). The jobs' reference queries run over
# a view ``raw_page_ratings`` (biz_key, page, fetched_at, position, user_key,
# stars) holding the extracted ratings; they start from these CTEs.

PAGE_RATINGS_CTE = """
r AS (SELECT user_key, biz_key, max(stars) AS stars FROM raw_page_ratings
      WHERE user_key IS NOT NULL AND biz_key IS NOT NULL GROUP BY user_key, biz_key)
"""

SPLIT_CTE = """
hs AS (SELECT *, CAST(('0x' || substr(md5(concat_ws(':', 42, user_key, biz_key)), 1, 8)) AS BIGINT)
                 / 4294967296.0 AS h FROM r),
train AS (SELECT user_key, biz_key, stars FROM hs WHERE h < 0.75),
test AS (SELECT user_key, biz_key, stars FROM hs WHERE h >= 0.75)
"""


def stderr_bias_ctes(src: str, prefix: str, damping_i: float = 0.5, damping_u: float = 0.5) -> str:
    """CTEs {prefix}mu, {prefix}ib and {prefix}ub of standard-error biases over table ``src``."""
    sd = "coalesce(stddev_samp(d), 2147483647.0)"
    return f"""
{prefix}mu AS (SELECT avg(stars::DOUBLE) AS mu, stddev_samp(stars::DOUBLE) AS sd FROM {src}),
{prefix}ib AS (SELECT biz_key, count(*) AS n, avg(d) AS mean_d, stddev_samp(d) AS sd_d,
                      avg(d) / (1 + ({damping_i} + {sd}) / sqrt(count(*))) AS bias
               FROM (SELECT biz_key, stars - mu AS d FROM {src}, {prefix}mu) GROUP BY biz_key),
{prefix}ub AS (SELECT user_key, count(*) AS n, avg(d) AS mean_d, stddev_samp(d) AS sd_d,
                      avg(d) / (1 + ({damping_u} + {sd}) / sqrt(count(*))) AS bias
               FROM (SELECT s.user_key, s.stars - m.mu - coalesce(i.bias, 0) AS d
                     FROM {src} s CROSS JOIN {prefix}mu m LEFT JOIN {prefix}ib i USING (biz_key))
               GROUP BY user_key)
"""


def standin_cte(src: str, key: str, name: str, mu_table: str) -> str:
    """CTE ``name`` of stand-in profile factors (f1, f2) per ``key`` over ``src``."""
    return f"""
{name} AS (SELECT {key}, count(*) AS n,
                  avg(stars::DOUBLE) - (SELECT mu FROM {mu_table}) AS f1,
                  avg(CASE WHEN stars = 5 THEN 1.0 ELSE 0.0 END) - avg(CASE WHEN stars = 1 THEN 1.0 ELSE 0.0 END) AS f2
           FROM {src} GROUP BY {key})
"""
