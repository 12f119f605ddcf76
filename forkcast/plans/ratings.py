"""Jobs that build and filter rating tables.

Page ratings come from the review-page archive (R: one row per user and
business, highest stars). Review ratings come from the open data set,
restricted to restaurants and kept with repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkcast.operators import catalog as cat_ops
from forkcast.operators import pages as page_ops
from forkcast.operators import ratings as ops
from forkcast.plans.common import PAGE_RATINGS_CTE, page_ratings, parsed_review_pages, review_pages
from forkcast.session import new_output_dir
from forkcast.sources.tables import read_table, write_parquet

RESTAURANT_CATEGORY = "Restaurants"


def build_page_ratings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Encode page ratings as (user_id, item_id, rating) with both dictionaries.

    Writes: quarantined pages (any audit flag), the rating table, the user
    and business dictionaries (key, id) and a count report; returns the
    stored rating table.
    """
    parsed = parsed_review_pages(spark, data_dir)
    folder = new_output_dir(spark, "page_ratings", out_dir)
    flagged = page_ops.flagged_pages(parsed).select("biz_key", "page", "fetched_at")
    quarantine = review_pages(spark, data_dir).join(flagged, ["biz_key", "page", "fetched_at"], "left_semi")
    write_parquet(quarantine, folder + "/quarantine")
    raw = page_ops.extract_ratings(parsed)
    reduced = page_ops.reduce_ratings(raw).checkpoint(eager=True)
    users = ops.build_dictionary(reduced, "user_key")
    items = ops.build_dictionary(reduced, "biz_key")
    write_parquet(users.select("key", "id"), folder + "/users")
    write_parquet(items.select("key", "id"), folder + "/items")
    u = spark.read.parquet(folder + "/users")
    i = spark.read.parquet(folder + "/items")
    write_parquet(ops.encode_ratings(reduced, u, i), folder + "/ratings")
    report = (raw.agg(F.count(F.lit(1)).alias("n_raw"))
              .crossJoin(reduced.agg(F.count(F.lit(1)).alias("n_deduplicated"))))
    write_parquet(report, folder + "/report")
    return spark.read.parquet(folder + "/ratings")


def restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open-data businesses whose categories contain exactly 'Restaurants'."""
    b = read_table(spark, data_dir, "ext_businesses")
    return b.where(F.coalesce(F.array_contains("categories", RESTAURANT_CATEGORY), F.lit(False)))


def build_review_ratings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Encode restaurant reviews as (review_id, user_id, item_id, rating), repeats kept.

    Writes the restaurant catalog with misspelled city and state values
    replaced (in those columns only), the rating table and both dictionaries.
    """
    folder = new_output_dir(spark, "review_ratings", out_dir)
    rest = restaurants(spark, data_dir)
    all_biz = read_table(spark, data_dir, "ext_businesses")
    fixed = rest
    postal_area = F.nullif(F.substring(F.trim("postal_code"), 1, 3), F.lit(""))
    for col in ("city", "state"):
        fixed = cat_ops.replace_values(fixed, col, cat_ops.canonical_values(all_biz, col, postal_area))
    write_parquet(fixed, folder + "/restaurants")
    reviews = (read_table(spark, data_dir, "ext_reviews", ["review_id", "user_id", "business_id", "stars"])
               .join(rest.select("business_id"), "business_id", "left_semi"))
    users = ops.build_dictionary(reviews, "user_id")
    items = ops.build_dictionary(reviews, "business_id")
    write_parquet(users.select("key", "id"), folder + "/users")
    write_parquet(items.select("key", "id"), folder + "/items")
    u = spark.read.parquet(folder + "/users")
    i = spark.read.parquet(folder + "/items")
    encoded = ops.encode_ratings(reviews, u, i, user_col="user_id", item_col="business_id",
                                 rating_col="stars", keep=["review_id"])
    write_parquet(encoded, folder + "/ratings")
    return spark.read.parquet(folder + "/ratings")


def write_support_subsets(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          cap: int = 11) -> DataFrame:
    """Store R partitioned by capped user and business counts; count per partition.

    Any threshold pair (a, b) then reads only partitions user_cap > a and
    item_cap > b.
    """
    r = ops.with_capped_counts(page_ratings(spark, data_dir), cap)
    path = write_parquet(r, new_output_dir(spark, "support_subsets", out_dir), partition_by=["user_cap", "item_cap"])
    stored = spark.read.parquet(path)
    return (stored.groupBy(F.col("user_cap").cast("int").alias("user_cap"),
                           F.col("item_cap").cast("int").alias("item_cap"))
            .agg(F.count(F.lit(1)).alias("n_ratings")))


def read_support_subset(spark: SparkSession, path: str, user_gt: int, item_gt: int) -> DataFrame:
    """Ratings of users and businesses above the thresholds, by partition pruning."""
    return (spark.read.parquet(path)
            .where((F.col("user_cap") > user_gt) & (F.col("item_cap") > item_gt)))


def active_user_ratings(spark: SparkSession, data_dir: str, more_than: int = 1) -> DataFrame:
    """Ratings of users with more than ``more_than`` ratings."""
    return ops.filter_active(page_ratings(spark, data_dir), "user_key", more_than).select(
        "user_key", "biz_key", "stars")


def active_item_ratings(spark: SparkSession, data_dir: str, more_than: int = 9) -> DataFrame:
    """Ratings of businesses with more than ``more_than`` ratings."""
    return ops.filter_active(page_ratings(spark, data_dir), "biz_key", more_than).select(
        "user_key", "biz_key", "stars")


def support_filter(spark: SparkSession, data_dir: str, user_gt: int = 1, item_gt: int = 9) -> DataFrame:
    """Ratings whose user and business both pass their thresholds (one pass)."""
    return ops.filter_support(page_ratings(spark, data_dir), user_gt, item_gt).select(
        "user_key", "biz_key", "stars")


# Reference SQL (DuckDB) for the open-data encoding: row count and density laws
# are checked in the tests; this states the kept reviews.

RESTAURANT_REVIEWS_SQL = """
SELECT r.review_id, r.user_id, r.business_id, r.stars FROM ext_reviews r
WHERE r.business_id IN (SELECT business_id FROM ext_businesses
                        WHERE coalesce(list_contains(categories, 'Restaurants'), false))
"""


# Reference SQL (DuckDB) over the view raw_page_ratings (see forkcast.plans.common).

ACTIVE_USER_RATINGS_SQL = f"""
WITH {PAGE_RATINGS_CTE}
SELECT user_key, biz_key, stars FROM r
WHERE user_key IN (SELECT user_key FROM r GROUP BY user_key HAVING count(*) > 1)
"""

ACTIVE_ITEM_RATINGS_SQL = f"""
WITH {PAGE_RATINGS_CTE}
SELECT user_key, biz_key, stars FROM r
WHERE biz_key IN (SELECT biz_key FROM r GROUP BY biz_key HAVING count(*) > 9)
"""

SUPPORT_FILTER_SQL = f"""
WITH {PAGE_RATINGS_CTE}
SELECT user_key, biz_key, stars FROM r
WHERE user_key IN (SELECT user_key FROM r GROUP BY user_key HAVING count(*) > 1)
  AND biz_key IN (SELECT biz_key FROM r GROUP BY biz_key HAVING count(*) > 9)
"""

WRITE_SUPPORT_SUBSETS_SQL = f"""
WITH {PAGE_RATINGS_CTE},
u AS (SELECT user_key, least(count(*), 11) AS uc FROM r GROUP BY user_key),
b AS (SELECT biz_key, least(count(*), 11) AS bc FROM r GROUP BY biz_key)
SELECT uc::INT AS user_cap, bc::INT AS item_cap, count(*) AS n_ratings
FROM r JOIN u USING (user_key) JOIN b USING (biz_key) GROUP BY uc, bc
"""

BUILD_PAGE_RATINGS_SQL = f"""
WITH {PAGE_RATINGS_CTE},
u AS (SELECT user_key, (row_number() OVER (ORDER BY count(*) DESC, user_key) - 1)::INT AS user_id
      FROM r GROUP BY user_key),
i AS (SELECT biz_key, (row_number() OVER (ORDER BY count(*) DESC, biz_key) - 1)::INT AS item_id
      FROM r GROUP BY biz_key)
SELECT u.user_id, i.item_id, r.stars::TINYINT AS rating FROM r JOIN u USING (user_key) JOIN i USING (biz_key)
"""

BUILD_REVIEW_RATINGS_SQL = f"""
WITH k AS ({RESTAURANT_REVIEWS_SQL}),
u AS (SELECT user_id, (row_number() OVER (ORDER BY count(*) DESC, user_id) - 1)::INT AS uid FROM k GROUP BY user_id),
i AS (SELECT business_id, (row_number() OVER (ORDER BY count(*) DESC, business_id) - 1)::INT AS iid
      FROM k GROUP BY business_id)
SELECT k.review_id, u.uid AS user_id, i.iid AS item_id, k.stars::TINYINT AS rating
FROM k JOIN u USING (user_id) JOIN i USING (business_id)
"""
