"""Bias models, predictions, top-k lists and model inspection over page ratings.

Jobs that are about what happens *after* a factorization (prediction,
top-k, inspection) use stand-in profile factors (m - mu, f5 - f1) so their
results are exact and checkable; the factorization jobs themselves live in
``forkcast.plans.factorize``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forkcast.functions.columns import dot
from forkcast.operators import bias as B
from forkcast.operators import predict as P
from forkcast.operators.topk import top_k_queries, top_k_targets
from forkcast.plans.common import PAGE_RATINGS_CTE, SPLIT_CTE, catalog_names, page_ratings, side_union
from forkcast.plans.common import standin_cte, stderr_bias_ctes


def item_user_biases(spark: SparkSession, data_dir: str, damping: float = 0.5) -> DataFrame:
    """Global mean and standard-error shrunk item and user biases of R."""
    r = page_ratings(spark, data_dir)
    stats = B.rating_stats(r)
    ib = B.item_bias_stderr(r, stats, damping)
    ub = B.user_bias_stderr(r, stats, ib, damping)
    cols = ["n_ratings", "mean_d", "sd_d", "bias"]
    out = side_union(ub.select("user_key", *cols), ib.select("biz_key", *cols), "user_key", "biz_key")
    return (out.crossJoin(F.broadcast(stats.select("mu")))
            .select("side", "key", "n_ratings", "mean_d", "sd_d", "bias", "mu"))


def item_bias_count(spark: SparkSession, data_dir: str, damping: float = 25.0) -> DataFrame:
    """Item offsets shrunk by a count damping."""
    r = page_ratings(spark, data_dir)
    return B.item_bias_count(r, B.rating_stats(r), damping).select("biz_key", "n_ratings", "bias")


def user_bias_count(spark: SparkSession, data_dir: str, item_damping: float = 25.0,
                    user_damping: float = 10.0) -> DataFrame:
    """User offsets after the count-damped item bias, shrunk by a count damping."""
    r = page_ratings(spark, data_dir)
    stats = B.rating_stats(r)
    ib = B.item_bias_count(r, stats, item_damping)
    return B.user_bias_count(r, stats, ib, user_damping).select("user_key", "n_ratings", "bias")


@dataclass
class HoldoutFit:
    """Train/test split of R and the bias model fitted on train."""

    train: DataFrame
    test: DataFrame
    stats: DataFrame
    item_bias: DataFrame
    user_bias: DataFrame


def holdout_fit(ratings: DataFrame, train_frac: float = 0.75, seed=42, item_damping: float = 0.5,
                user_damping: float = 0.5) -> HoldoutFit:
    train, test = P.split_ratings(ratings, train_frac, seed)
    stats = B.rating_stats(train)
    ib = B.item_bias_stderr(train, stats, item_damping)
    ub = B.user_bias_stderr(train, stats, ib, user_damping)
    return HoldoutFit(train, test, stats, ib, ub)


def _holdout(spark: SparkSession, data_dir: str) -> HoldoutFit:
    return holdout_fit(page_ratings(spark, data_dir))


def predict_bias_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out ratings predicted by mu + b_i + b_u fitted on train; unseen keys dropped."""
    h = _holdout(spark, data_dir)
    return (P.predict_bias(h.test, h.stats, h.item_bias, h.user_bias, "drop")
            .select("user_key", "biz_key", "stars", "prediction"))


def _standins(train: DataFrame, stats: DataFrame) -> tuple[DataFrame, DataFrame]:
    return B.standin_factors(train, stats, "user_key"), B.standin_factors(train, stats, "biz_key")


def predict_hybrid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out ratings predicted by mu + b_u + b_i + p_u . q_i (stand-in factors from train)."""
    h = _holdout(spark, data_dir)
    uf, itf = _standins(h.train, h.stats)
    return (P.predict_hybrid(h.test, h.stats, h.item_bias, h.user_bias, uf, itf)
            .select("user_key", "biz_key", "stars", "prediction"))


def predict_plain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out ratings predicted by the factor dot product alone."""
    h = _holdout(spark, data_dir)
    uf, itf = _standins(h.train, h.stats)
    return P.predict_plain(h.test, uf, itf).select("user_key", "biz_key", "stars", "prediction")


def predict_naive(spark: SparkSession, data_dir: str, seed=42) -> DataFrame:
    """Held-out ratings predicted by the training mean plus scaled Gaussian noise."""
    h = _holdout(spark, data_dir)
    return P.predict_naive(h.test, h.stats, seed).select("user_key", "biz_key", "stars", "prediction")


def support_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per business a support factor 1 - 1/sqrt(n)."""
    return P.support_discount(page_ratings(spark, data_dir))


def discount_predictions(spark: SparkSession, data_dir: str, exponent: float = 0.5) -> DataFrame:
    """Hybrid predictions multiplied by 1 - n_train^(-exponent)."""
    h = _holdout(spark, data_dir)
    uf, itf = _standins(h.train, h.stats)
    pred = P.predict_hybrid(h.test, h.stats, h.item_bias, h.user_bias, uf, itf)
    counts = h.train.groupBy("biz_key").agg(F.count(F.lit(1)).alias("n_train"))
    return (P.discount_predictions(pred, counts, exponent)
            .select("user_key", "biz_key", "stars", "prediction", "n_train", "discounted"))


def _full_standins(spark: SparkSession, data_dir: str):
    r = page_ratings(spark, data_dir)
    stats = B.rating_stats(r)
    return r, stats, B.standin_factors(r, stats, "user_key"), B.standin_factors(r, stats, "biz_key")


def top_items_per_user(spark: SparkSession, data_dir: str, k: int = 10, include_bias: bool = False) -> DataFrame:
    """Per rating user, the k businesses with the highest factor score (rated ones included).

    The score is the residual part p . q; include_bias=True ranks on
    p . q + b_i instead (the user's own bias and the mean do not change a
    user's order), by appending 1 to p and b_i to q.
    """
    r, stats, uf, itf = _full_standins(spark, data_dir)
    if include_bias:
        ib = B.item_bias_stderr(r, stats, 0.5).select("biz_key", "bias")
        uf = uf.withColumn("features", F.concat("features", F.array(F.lit(1.0))))
        itf = itf.join(ib, "biz_key").withColumn("features", F.concat("features", F.array("bias")))
    return top_k_targets(uf, itf, k, "user_key", "biz_key").select("user_key", "rank", "biz_key", "score")


def top_items_with_bias(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per rating user, the k businesses with the highest full prediction (rated ones included).

    Mean and biases join the factors as two more dimensions, and predictions
    are compared to nine decimals.
    """
    r, stats, uf, itf = _full_standins(spark, data_dir)
    ib = B.item_bias_stderr(r, stats, 0.5)
    ub = B.user_bias_stderr(r, stats, ib, 0.5).select("user_key", "bias")
    users = (uf.select("user_key", F.col("features").alias("p")).join(ub, "user_key")
             .crossJoin(F.broadcast(stats.select("mu"))).withColumn("level", F.col("mu") + F.col("bias")))
    items = (itf.select("biz_key", F.col("features").alias("q"))
             .join(ib.select("biz_key", F.col("bias").alias("item_bias")), "biz_key"))
    one = F.lit(1.0)
    best = top_k_targets(users.select("user_key", F.concat("p", F.array(one, "level")).alias("features")),
                         items.select("biz_key", F.concat("q", F.array("item_bias", one)).alias("features")),
                         k, decimals=9).drop("score")
    return (best.join(items, "biz_key").join(users, "user_key").withColumn("score", dot("p", "q"))
            .select("user_key", "rank", "biz_key", "score", "item_bias",
                    (F.col("level") + F.col("item_bias") + F.col("score")).alias("prediction")))


def top_users_per_item(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per rated business, the k users with the highest factor score."""
    _, _, uf, itf = _full_standins(spark, data_dir)
    return top_k_queries(uf, itf, k, "user_key", "biz_key")


def _dims(factors: DataFrame, key: str) -> DataFrame:
    return factors.select(key, F.posexplode("features").alias("d", "value")).withColumn("dim", F.col("d") + 1)


def factor_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item factor dimension: mean, population deviation, min, max; widest first."""
    _, _, _, itf = _full_standins(spark, data_dir)
    per_dim = (_dims(itf, "biz_key").groupBy("dim")
               .agg(F.avg("value").alias("mean"), F.stddev_pop("value").alias("sd_pop"),
                    F.min("value").alias("min"), F.max("value").alias("max")))
    w = Window.orderBy(F.col("sd_pop").desc(), F.col("dim").asc())
    # One row per factor dimension: the window runs over rank-many rows.
    return per_dim.select(F.col("dim").cast("int").alias("dim"), "mean", "sd_pop", "min", "max",
                          F.row_number().over(w).cast("int").alias("spread_rank"))


def factor_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest and highest business on each item dimension, with catalog names."""
    _, _, _, itf = _full_standins(spark, data_dir)
    d = _dims(itf, "biz_key")
    low = d.groupBy("dim").agg(F.min(F.struct("value", "biz_key")).alias("x"))
    # Highest value, ties by smaller key: max over (value, inverted key order)
    # is not expressible on strings, so take the max value and then the
    # smallest key that reaches it.
    hi_val = d.groupBy("dim").agg(F.max("value").alias("hv"))
    high = (d.join(hi_val, "dim").where(F.col("value") == F.col("hv"))
            .groupBy("dim").agg(F.min(F.struct("biz_key", "value")).alias("y")))
    lows = low.select("dim", F.lit("low").alias("end"), F.col("x.biz_key").alias("biz_key"),
                      F.col("x.value").alias("value"))
    highs = high.select("dim", F.lit("high").alias("end"), F.col("y.biz_key").alias("biz_key"),
                        F.col("y.value").alias("value"))
    names = catalog_names(spark, data_dir)
    return (lows.unionByName(highs).join(names, "biz_key", "left")
            .select(F.col("dim").cast("int").alias("dim"), "end", "biz_key", "name", "value"))


def parameter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, population deviation, min and max of each factor matrix and bias vector."""
    r, stats, uf, itf = _full_standins(spark, data_dir)
    ib = B.item_bias_stderr(r, stats, 0.5)
    ub = B.user_bias_stderr(r, stats, ib, 0.5)
    parts = [
        uf.select(F.lit("user_factors").alias("part"), F.explode("features").alias("v")),
        itf.select(F.lit("item_factors").alias("part"), F.explode("features").alias("v")),
        ub.select(F.lit("user_bias").alias("part"), F.col("bias").alias("v")),
        ib.select(F.lit("item_bias").alias("part"), F.col("bias").alias("v")),
    ]
    allv = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])
    return (allv.groupBy("part")
            .agg(F.count("v").alias("n_values"), F.avg("v").alias("mean"), F.stddev_pop("v").alias("sd_pop"),
                 F.min("v").alias("min"), F.max("v").alias("max")))


def bias_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business with the highest ('best') and the lowest ('worst') item bias."""
    r = page_ratings(spark, data_dir)
    ib = B.item_bias_stderr(r, B.rating_stats(r), 0.5)
    worst = ib.agg(F.min(F.struct("bias", "biz_key", "n_ratings")).alias("x"))
    top = ib.agg(F.max("bias").alias("hb"))
    best = (ib.crossJoin(F.broadcast(top)).where(F.col("bias") == F.col("hb"))
            .agg(F.min(F.struct("biz_key", "bias", "n_ratings")).alias("x")))
    rows = (best.select(F.lit("best").alias("end"), "x.biz_key", "x.bias", "x.n_ratings")
            .unionByName(worst.select(F.lit("worst").alias("end"), "x.biz_key", "x.bias", "x.n_ratings")))
    return (rows.join(catalog_names(spark, data_dir), "biz_key", "left")
            .select("end", "biz_key", "name", "bias", "n_ratings"))


def factor_projection(spark: SparkSession, data_dir: str, x: int = 1, y: int = 2, n: int = 200) -> DataFrame:
    """Two item dimensions with names for the n most-rated businesses (joined by key)."""
    _, _, _, itf = _full_standins(spark, data_dir)
    top = itf.orderBy(F.col("n_ratings").desc(), F.col("biz_key").asc()).limit(n)
    return (top.join(catalog_names(spark, data_dir), "biz_key", "left")
            .select("biz_key", "name", "n_ratings", F.get("features", x - 1).alias("x_value"),
                    F.get("features", y - 1).alias("y_value")))



# Reference SQL (DuckDB) over the view raw_page_ratings (see forkcast.plans.common).

_FULL = PAGE_RATINGS_CTE + "," + stderr_bias_ctes("r", "f_")
_HOLD = PAGE_RATINGS_CTE + "," + SPLIT_CTE + "," + stderr_bias_ctes("train", "t_")

ITEM_USER_BIASES_SQL = f"""
WITH {_FULL}
SELECT 'user' AS side, user_key AS key, n AS n_ratings, mean_d, sd_d, bias, (SELECT mu FROM f_mu) AS mu FROM f_ub
UNION ALL
SELECT 'item', biz_key, n, mean_d, sd_d, bias, (SELECT mu FROM f_mu) FROM f_ib
"""

_COUNT_ITEMS = """
cm AS (SELECT avg(stars::DOUBLE) AS mu FROM r),
ci AS (SELECT biz_key, count(*) AS n_ratings, sum(stars - mu) / (25 + count(*)) AS bias FROM r, cm GROUP BY biz_key)
"""

ITEM_BIAS_COUNT_SQL = f"WITH {PAGE_RATINGS_CTE}, {_COUNT_ITEMS} SELECT biz_key, n_ratings, bias FROM ci"

USER_BIAS_COUNT_SQL = f"""
WITH {PAGE_RATINGS_CTE}, {_COUNT_ITEMS}
SELECT r.user_key, count(*) AS n_ratings, sum(r.stars - cm.mu - ci.bias) / (10 + count(*)) AS bias
FROM r JOIN ci USING (biz_key), cm GROUP BY r.user_key
"""

BIAS_PREDICTIONS_CTE = """
p AS (SELECT s.user_key, s.biz_key, s.stars, m.mu + i.bias + u.bias AS prediction
      FROM test s JOIN t_ib i USING (biz_key) JOIN t_ub u USING (user_key) CROSS JOIN t_mu m)
"""

PREDICT_BIAS_ONLY_SQL = f"WITH {_HOLD}, {BIAS_PREDICTIONS_CTE} SELECT * FROM p"

_TRAIN_STANDINS = standin_cte("train", "user_key", "uf", "t_mu") + "," + standin_cte("train", "biz_key", "qf", "t_mu")

HYBRID_PREDICTIONS_CTE = """
hp AS (SELECT s.user_key, s.biz_key, s.stars,
              m.mu + i.bias + u.bias + (uf.f1 * qf.f1 + uf.f2 * qf.f2) AS prediction
       FROM test s JOIN t_ib i USING (biz_key) JOIN t_ub u USING (user_key) CROSS JOIN t_mu m
       JOIN qf USING (biz_key) JOIN uf USING (user_key))
"""

PREDICT_HYBRID_SQL = f"WITH {_HOLD}, {_TRAIN_STANDINS}, {HYBRID_PREDICTIONS_CTE} SELECT * FROM hp"

PREDICT_PLAIN_SQL = f"""
WITH {_HOLD}, {_TRAIN_STANDINS}
SELECT s.user_key, s.biz_key, s.stars, uf.f1 * qf.f1 + uf.f2 * qf.f2 AS prediction
FROM test s JOIN qf USING (biz_key) JOIN uf USING (user_key)
"""

SUPPORT_DISCOUNT_SQL = f"""
WITH {PAGE_RATINGS_CTE}
SELECT biz_key, count(*) AS n_ratings, 1 - 1 / sqrt(count(*)) AS discount FROM r GROUP BY biz_key
"""

DISCOUNT_PREDICTIONS_SQL = f"""
WITH {_HOLD}, {_TRAIN_STANDINS}, {HYBRID_PREDICTIONS_CTE},
nt AS (SELECT biz_key, count(*) AS n_train FROM train GROUP BY biz_key)
SELECT hp.user_key, hp.biz_key, hp.stars, hp.prediction, nt.n_train,
       hp.prediction * (1 - pow(nt.n_train::DOUBLE, -0.5)) AS discounted
FROM hp JOIN nt USING (biz_key)
"""

_FULL_STANDINS = standin_cte("r", "user_key", "uf", "f_mu") + "," + standin_cte("r", "biz_key", "qf", "f_mu")

TOP_ITEMS_PER_USER_SQL = f"""
WITH {_FULL}, {_FULL_STANDINS},
s AS (SELECT uf.user_key, qf.biz_key, uf.f1 * qf.f1 + uf.f2 * qf.f2 AS score FROM uf, qf)
SELECT user_key, rank::INT AS rank, biz_key, score FROM (
  SELECT *, row_number() OVER (PARTITION BY user_key ORDER BY score DESC, biz_key) AS rank FROM s)
WHERE rank <= 10
"""

TOP_ITEMS_WITH_BIAS_SQL = f"""
WITH {_FULL}, {_FULL_STANDINS},
s AS (SELECT uf.user_key, qf.biz_key, uf.f1 * qf.f1 + uf.f2 * qf.f2 AS score, i.bias AS item_bias,
             m.mu + u.bias + i.bias + uf.f1 * qf.f1 + uf.f2 * qf.f2 AS prediction
      FROM uf JOIN f_ub u USING (user_key), qf JOIN f_ib i USING (biz_key), f_mu m)
SELECT user_key, rank::INT AS rank, biz_key, score, item_bias, prediction FROM (
  SELECT *, row_number() OVER (PARTITION BY user_key ORDER BY round(prediction, 9) DESC, biz_key) AS rank FROM s)
WHERE rank <= 10
"""

TOP_USERS_PER_ITEM_SQL = f"""
WITH {_FULL}, {_FULL_STANDINS},
s AS (SELECT qf.biz_key, uf.user_key, uf.f1 * qf.f1 + uf.f2 * qf.f2 AS score FROM uf, qf)
SELECT biz_key, rank::INT AS rank, user_key, score FROM (
  SELECT *, row_number() OVER (PARTITION BY biz_key ORDER BY score DESC, user_key) AS rank FROM s)
WHERE rank <= 10
"""

_CATALOG_NAMES_CTE = """
names AS (SELECT biz_key, name FROM biz_catalog
          QUALIFY row_number() OVER (PARTITION BY biz_key ORDER BY fetched_at DESC, review_count DESC, url) = 1)
"""

FACTOR_STATS_SQL = f"""
WITH {_FULL}, {_FULL_STANDINS},
d AS (SELECT 1 AS dim, f1 AS v FROM qf UNION ALL SELECT 2, f2 FROM qf),
s AS (SELECT dim, avg(v) AS mean, stddev_pop(v) AS sd_pop, min(v) AS min, max(v) AS max FROM d GROUP BY dim)
SELECT dim::INT AS dim, mean, sd_pop, min, max,
       row_number() OVER (ORDER BY sd_pop DESC, dim)::INT AS spread_rank FROM s
"""

FACTOR_EXTREMES_SQL = f"""
WITH {_FULL}, {_FULL_STANDINS}, {_CATALOG_NAMES_CTE},
d AS (SELECT 1 AS dim, biz_key, f1 AS v FROM qf UNION ALL SELECT 2, biz_key, f2 FROM qf),
e AS (SELECT dim, 'low' AS "end", biz_key, v FROM d
      QUALIFY row_number() OVER (PARTITION BY dim ORDER BY v, biz_key) = 1
      UNION ALL
      SELECT dim, 'high', biz_key, v FROM d
      QUALIFY row_number() OVER (PARTITION BY dim ORDER BY v DESC, biz_key) = 1)
SELECT e.dim::INT AS dim, e."end", e.biz_key, names.name, e.v AS value FROM e LEFT JOIN names USING (biz_key)
"""

PARAMETER_SUMMARY_SQL = f"""
WITH {_FULL}, {_FULL_STANDINS},
v AS (SELECT 'user_factors' AS part, f1 AS x FROM uf UNION ALL SELECT 'user_factors', f2 FROM uf
      UNION ALL SELECT 'item_factors', f1 FROM qf UNION ALL SELECT 'item_factors', f2 FROM qf
      UNION ALL SELECT 'user_bias', bias FROM f_ub UNION ALL SELECT 'item_bias', bias FROM f_ib)
SELECT part, count(x) AS n_values, avg(x) AS mean, stddev_pop(x) AS sd_pop, min(x) AS min, max(x) AS max
FROM v GROUP BY part
"""

BIAS_EXTREMES_SQL = f"""
WITH {_FULL}, {_CATALOG_NAMES_CTE},
e AS (SELECT 'best' AS "end", biz_key, bias, n FROM f_ib
      QUALIFY row_number() OVER (ORDER BY bias DESC, biz_key) = 1
      UNION ALL
      SELECT 'worst', biz_key, bias, n FROM f_ib QUALIFY row_number() OVER (ORDER BY bias, biz_key) = 1)
SELECT e."end", e.biz_key, names.name, e.bias, e.n AS n_ratings FROM e LEFT JOIN names USING (biz_key)
"""

FACTOR_PROJECTION_SQL = f"""
WITH {_FULL}, {_FULL_STANDINS}, {_CATALOG_NAMES_CTE},
top AS (SELECT * FROM qf ORDER BY n DESC, biz_key LIMIT 200)
SELECT top.biz_key, names.name, top.n AS n_ratings, top.f1 AS x_value, top.f2 AS y_value
FROM top LEFT JOIN names USING (biz_key)
"""
