"""Profiles of the open review data set's rating matrix.

Every review row is one rating; repeated reviews of a business by a user
count separately. All reports are single grouped aggregates (counts of
counts, running sums over a small histogram), so each is one or two
shuffles whatever the table size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forkcast.operators.ratings import entity_counts
from forkcast.plans.common import ext_reviews, side_union
from forkcast.sources.tables import read_table

SIDES = (("user", "user_id"), ("item", "business_id"))


def matrix_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings, users, businesses and mean ratings per user and per business."""
    r = ext_reviews(spark, data_dir, ["user_id", "business_id"])
    return (r.agg(F.count(F.lit(1)).alias("n_ratings"), F.count_distinct("user_id").alias("n_users"),
                  F.count_distinct("business_id").alias("n_items"))
            .withColumn("per_user", F.col("n_ratings") / F.col("n_users"))
            .withColumn("per_item", F.col("n_ratings") / F.col("n_items")))


def ratings_per_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of ratings of every user and every business."""
    r = ext_reviews(spark, data_dir, ["user_id", "business_id"])
    return side_union(entity_counts(r, "user_id"), entity_counts(r, "business_id"),
                      "user_id", "business_id").select("side", "key", "n_ratings")


def _count_of_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(side, c, n_entities, n_ratings): how many keys have exactly c ratings."""
    r = ext_reviews(spark, data_dir, ["user_id", "business_id"])
    parts = []
    for side, col in SIDES:
        parts.append(entity_counts(r, col, "c").groupBy("c")
                     .agg(F.count(F.lit(1)).alias("n_entities"), F.sum("c").alias("n_ratings"))
                     .withColumn("side", F.lit(side)))
    return parts[0].unionByName(parts[1])


def _grid(spark: SparkSession, lo: int, hi: int, name: str) -> DataFrame:
    sides = spark.createDataFrame([(s,) for s, _ in SIDES], "side string")
    return sides.crossJoin(spark.range(lo, hi + 1).select(F.col("id").cast("int").alias(name)))


def count_histogram(spark: SparkSession, data_dir: str, upto: int = 10) -> DataFrame:
    """Keys with exactly n ratings for n in 1..upto, empty bins included."""
    coc = _count_of_counts(spark, data_dir).where(F.col("c") <= upto)
    grid = _grid(spark, 1, upto, "n")
    return (grid.join(coc.withColumnRenamed("c", "n"), ["side", "n"], "left")
            .select("side", "n", F.coalesce("n_entities", F.lit(0)).cast("bigint").alias("n_entities")))


def retention_curve(spark: SparkSession, data_dir: str, upto: int = 10) -> DataFrame:
    """Keys and ratings left above each threshold 0..upto, with keys dropped.

    Built from the count-of-counts table (one row per distinct count), so
    the window runs over a small table.
    """
    coc = _count_of_counts(spark, data_dir)
    totals = coc.groupBy("side").agg(F.sum("n_entities").alias("keys"), F.sum("n_ratings").alias("ratings"))
    grid = _grid(spark, 0, upto, "t")
    below = (grid.join(coc, "side")
             .where(F.col("c") <= F.col("t"))
             .groupBy("side", "t")
             .agg(F.sum("n_entities").alias("k_drop"), F.sum("n_ratings").alias("r_drop")))
    return (grid.join(totals, "side").join(below, ["side", "t"], "left")
            .select("side", "t",
                    (F.col("keys") - F.coalesce("k_drop", F.lit(0))).cast("bigint").alias("entities_left"),
                    (F.col("ratings") - F.coalesce("r_drop", F.lit(0))).cast("bigint").alias("ratings_left"),
                    F.coalesce("k_drop", F.lit(0)).cast("bigint").alias("entities_dropped")))


def support_grid_counts(spark: SparkSession, data_dir: str, upto: int = 10) -> DataFrame:
    """Ratings left for every (user_gt, item_gt) pair in 0..upto.

    Counts are capped at upto + 1 and the ratings grouped by the capped
    pair (at most (upto + 1)^2 groups); the threshold grid is then a join
    between two tiny tables.
    """
    r = ext_reviews(spark, data_dir, ["user_id", "business_id"])
    cap = upto + 1
    uc = entity_counts(r, "user_id", "_u")
    ic = entity_counts(r, "business_id", "_i")
    capped = (r.join(ic, "business_id").join(uc, "user_id")
              .groupBy(F.least("_u", F.lit(cap)).alias("u"), F.least("_i", F.lit(cap)).alias("i"))
              .agg(F.count(F.lit(1)).alias("n")))
    grid = (spark.range(0, upto + 1).select(F.col("id").cast("int").alias("user_gt"))
            .crossJoin(spark.range(0, upto + 1).select(F.col("id").cast("int").alias("item_gt"))))
    return (grid.join(F.broadcast(capped), (F.col("u") > F.col("user_gt")) & (F.col("i") > F.col("item_gt")), "left")
            .groupBy("user_gt", "item_gt")
            .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_ratings")))


def binned_activity(spark: SparkSession, data_dir: str, bins: int = 500) -> DataFrame:
    """Equal-width histogram of ratings per user; the maximum goes in the last bin."""
    r = ext_reviews(spark, data_dir, ["user_id"])
    counts = entity_counts(r, "user_id", "c")
    bounds = counts.agg(F.min("c").alias("lo"), F.max("c").alias("hi"))
    w = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    b = (F.when(F.col("hi") == F.col("lo"), F.lit(1))
         .otherwise(F.least(F.floor((F.col("c") - F.col("lo")) / w) + 1, F.lit(bins))).cast("int"))
    per_bin = (counts.crossJoin(F.broadcast(bounds)).withColumn("bin", b)
               .groupBy("bin").agg(F.count(F.lit(1)).alias("n_users")))
    grid = (spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
            .crossJoin(F.broadcast(bounds)))
    return (grid.join(per_bin, "bin", "left")
            .select("bin", (F.col("lo") + (F.col("bin") - 1) * w).cast("double").alias("lower"),
                    F.coalesce("n_users", F.lit(0)).cast("bigint").alias("n_users")))


def top_raters(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most active users, ties by ascending user_id."""
    r = ext_reviews(spark, data_dir, ["user_id", "stars"])
    per_user = r.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_ratings"),
                                        F.avg(F.col("stars").cast("double")).alias("mean_stars"))
    top = per_user.orderBy(F.col("n_ratings").desc(), F.col("user_id").asc()).limit(k)
    w = Window.orderBy(F.col("n_ratings").desc(), F.col("user_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "user_id", "n_ratings", "mean_stars")


def mean_rating_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean stars per user plus one row (user_id NULL) over all rows."""
    r = ext_reviews(spark, data_dir, ["user_id", "stars"])
    s = F.col("stars").cast("double")
    return (r.rollup("user_id").agg(F.count(F.lit(1)).alias("n_ratings"), F.avg(s).alias("mean_stars"),
                                     F.grouping("user_id").alias("_g"))
            .where((F.col("_g") == 1) | F.col("user_id").isNotNull())
            .drop("_g"))


def describe_columns(spark: SparkSession, data_dir: str, columns=("stars", "useful")) -> DataFrame:
    """Count, mean, sample deviation, minimum and maximum per numeric column."""
    r = ext_reviews(spark, data_dir, list(columns))
    long = r.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("v"))
                                        for c in columns])).alias("x")).select("x.*")
    return (long.groupBy("column")
            .agg(F.count("v").alias("n"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("sd"),
                 F.min("v").alias("min"), F.max("v").alias("max")))


def approx_distinct_raters(spark: SparkSession, data_dir: str, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct reviewers per business, with the exact row count.

    The estimate is capped by the row count, which is a hard upper bound.
    """
    r = ext_reviews(spark, data_dir, ["business_id", "user_id"])
    return (r.groupBy("business_id")
            .agg(F.approx_count_distinct("user_id", rsd).alias("_a"), F.count(F.lit(1)).alias("n_reviews"))
            .select("business_id", F.least("_a", "n_reviews").alias("users_approx"), "n_reviews"))


def approx_activity_quantiles(spark: SparkSession, data_dir: str, qs=(0.5, 0.9, 0.99, 0.999),
                              accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of ratings per user and per business.

    ``percentile_approx`` keeps a bounded sketch per partition, so the
    answer needs no sort of the count table; values are actual counts.
    """
    r = ext_reviews(spark, data_dir, ["user_id", "business_id"])
    parts = []
    for side, col in SIDES:
        c = entity_counts(r, col, "c")
        parts.append(c.agg(F.percentile_approx("c", list(qs), accuracy).alias("vals"))
                     .select(F.lit(side).alias("side"),
                             F.posexplode("vals").alias("i", "value")))
    qarr = F.array(*[F.lit(float(q)) for q in qs])
    return (parts[0].unionByName(parts[1])
            .select("side", F.element_at(qarr, F.col("i") + 1).alias("q"), F.col("value").cast("bigint")))


def location_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Businesses and restaurants per (state, city) exactly as stored."""
    b = read_table(spark, data_dir, "ext_businesses", ["state", "city", "categories"])
    is_rest = F.coalesce(F.array_contains("categories", "Restaurants"), F.lit(False))
    return (b.groupBy("state", "city")
            .agg(F.count(F.lit(1)).alias("n_businesses"), F.count_if(is_rest).alias("n_restaurants")))


# Reference SQL (DuckDB, tables registered as views under their names), used
# by the tests to check the jobs above on whole tables.

MATRIX_SUMMARY_SQL = """
SELECT count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, count(DISTINCT business_id) AS n_items,
       count(*) / count(DISTINCT user_id) AS per_user, count(*) / count(DISTINCT business_id) AS per_item
FROM ext_reviews
"""

RATINGS_PER_ENTITY_SQL = """
SELECT 'user' AS side, user_id AS key, count(*) AS n_ratings FROM ext_reviews GROUP BY user_id
UNION ALL
SELECT 'item' AS side, business_id AS key, count(*) AS n_ratings FROM ext_reviews GROUP BY business_id
"""

COUNT_HISTOGRAM_SQL = """
WITH c AS (
  SELECT 'user' AS side, count(*) AS c FROM ext_reviews GROUP BY user_id
  UNION ALL SELECT 'item', count(*) FROM ext_reviews GROUP BY business_id),
g AS (SELECT s.side, n::INT AS n FROM (VALUES ('user'), ('item')) s(side), range(1, 11) r(n))
SELECT g.side, g.n, (SELECT count(*) FROM c WHERE c.side = g.side AND c.c = g.n) AS n_entities FROM g
"""

RETENTION_CURVE_SQL = """
WITH c AS (
  SELECT 'user' AS side, count(*) AS c FROM ext_reviews GROUP BY user_id
  UNION ALL SELECT 'item', count(*) FROM ext_reviews GROUP BY business_id),
g AS (SELECT s.side, t::INT AS t FROM (VALUES ('user'), ('item')) s(side), range(0, 11) r(t))
SELECT g.side, g.t,
  (SELECT count(*) FROM c WHERE c.side = g.side AND c.c > g.t) AS entities_left,
  (SELECT coalesce(sum(c), 0)::BIGINT FROM c WHERE c.side = g.side AND c.c > g.t) AS ratings_left,
  (SELECT count(*) FROM c WHERE c.side = g.side AND c.c <= g.t) AS entities_dropped
FROM g
"""

SUPPORT_GRID_COUNTS_SQL = """
WITH u AS (SELECT user_id, count(*) AS cu FROM ext_reviews GROUP BY user_id),
b AS (SELECT business_id, count(*) AS cb FROM ext_reviews GROUP BY business_id),
r AS (SELECT cu, cb FROM ext_reviews JOIN u USING (user_id) JOIN b USING (business_id)),
g AS (SELECT a::INT AS user_gt, c::INT AS item_gt FROM range(0, 11) x(a), range(0, 11) y(c))
SELECT user_gt, item_gt, (SELECT count(*) FROM r WHERE cu > user_gt AND cb > item_gt) AS n_ratings FROM g
"""

BINNED_ACTIVITY_SQL = """
WITH c AS (SELECT count(*) AS c FROM ext_reviews GROUP BY user_id),
m AS (SELECT min(c) AS lo, max(c) AS hi FROM c),
b AS (SELECT CASE WHEN hi = lo THEN 1 ELSE least(floor((c - lo) / ((hi - lo) / 500.0)) + 1, 500) END::INT AS bin
      FROM c, m)
SELECT g.bin::INT AS bin, (lo + (g.bin - 1) * ((hi - lo) / 500.0))::DOUBLE AS lower,
       (SELECT count(*) FROM b WHERE b.bin = g.bin) AS n_users
FROM range(1, 501) g(bin), m
"""

TOP_RATERS_SQL = """
SELECT row_number() OVER (ORDER BY count(*) DESC, user_id)::INT AS rank, user_id, count(*) AS n_ratings,
       avg(stars::DOUBLE) AS mean_stars
FROM ext_reviews GROUP BY user_id ORDER BY rank LIMIT 10
"""

MEAN_RATING_BY_USER_SQL = """
SELECT user_id, count(*) AS n_ratings, avg(stars::DOUBLE) AS mean_stars FROM ext_reviews GROUP BY user_id
UNION ALL
SELECT NULL, count(*), avg(stars::DOUBLE) FROM ext_reviews
"""

DESCRIBE_COLUMNS_SQL = """
SELECT 'stars' AS "column", count(stars) AS n, avg(stars::DOUBLE) AS mean, stddev_samp(stars::DOUBLE) AS sd,
       min(stars)::DOUBLE AS min, max(stars)::DOUBLE AS max FROM ext_reviews
UNION ALL
SELECT 'useful', count(useful), avg(useful::DOUBLE), stddev_samp(useful::DOUBLE), min(useful)::DOUBLE,
       max(useful)::DOUBLE FROM ext_reviews
"""

LOCATION_COUNTS_SQL = """
SELECT state, city, count(*) AS n_businesses,
       count(*) FILTER (WHERE coalesce(list_contains(categories, 'Restaurants'), false)) AS n_restaurants
FROM ext_businesses GROUP BY state, city
"""
