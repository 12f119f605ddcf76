"""Evaluation jobs: error and ranking metrics of held-out predictions,
baselines and cross-validation of the bias model.

The metric jobs score the bias-only model's held-out predictions (see
``forkcast.plans.models.predict_bias_only``).
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkcast.functions.columns import stderr_shrunk
from forkcast.operators import bias as B
from forkcast.operators import metrics as M
from forkcast.operators import predict as P
from forkcast.plans.common import PAGE_RATINGS_CTE, SPLIT_CTE, page_ratings, stderr_bias_ctes
from forkcast.plans.models import BIAS_PREDICTIONS_CTE, holdout_fit, predict_bias_only


def mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """n, mean absolute error and RMSE of the bias-only held-out predictions."""
    return M.error_summary(predict_bias_only(spark, data_dir))


def concordant_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concordant and discordant within-user pairs and their fraction (FCP)."""
    return M.concordant_pairs(predict_bias_only(spark, data_dir))


def rank_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted rank, ideal rank and both discounted gains per held-out rating."""
    d = M.rank_detail(predict_bias_only(spark, data_dir))
    return d.select("user_key", "biz_key", "stars", "prediction", F.col("pred_rank").cast("int"),
                    F.col("ideal_rank").cast("int"), "dcg_term", "ideal_term")


def ndcg_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """NDCG over each user's whole list of held-out ratings."""
    return (M.ndcg_by_user(M.rank_detail(predict_bias_only(spark, data_dir)))
            .select("user_key", "n_rows", "dcg", "idcg", "ndcg"))


def ndcg_at_k_by_user(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """NDCG with each ordering cut at k, per user."""
    return (M.ndcg_by_user(M.rank_detail(predict_bias_only(spark, data_dir)), k=k)
            .select("user_key", "dcg", "idcg", "ndcg"))


def ndcg_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """n_users, 1 - mean NDCG over whole lists, and 1 - mean NDCG@10."""
    detail = M.rank_detail(predict_bias_only(spark, data_dir))
    whole = M.ndcg_by_user(detail).select("user_key", F.col("ndcg").alias("a"))
    at10 = M.ndcg_by_user(detail, k=10).select("user_key", F.col("ndcg").alias("b"))
    return (whole.join(at10, "user_key")
            .agg(F.count(F.lit(1)).alias("n_users"), (F.lit(1.0) - F.avg("a")).alias("loss"),
                 (F.lit(1.0) - F.avg("b")).alias("loss_at_10")))


def top_quantile_loss(spark: SparkSession, data_dir: str, q: float = 0.95, top: float = 5.0) -> DataFrame:
    """top minus the mean stars of rows at or above their user's q-quantile prediction."""
    return M.top_quantile_loss(predict_bias_only(spark, data_dir), q, top)


def prediction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample deviation of ratings and predictions of held-out rows."""
    return M.prediction_summary(predict_bias_only(spark, data_dir))


def _score(pred: DataFrame, label: str, part: str) -> DataFrame:
    err = M.error_summary(pred).select("n", "rmse")
    loss = M.ndcg_loss(pred, k=10).select(F.col("loss").alias("ndcg10_loss"))
    return (err.crossJoin(loss)
            .select(F.lit(label).alias("baseline"), F.lit(part).alias("part"), "n", "rmse", "ndcg10_loss"))


def baseline_report(spark: SparkSession, data_dir: str, seed=42) -> DataFrame:
    """Random and undamped bias-only baselines scored on train and test."""
    h = holdout_fit(page_ratings(spark, data_dir), item_damping=0.0, user_damping=0.0)
    out = None
    for part, rows in (("train", h.train), ("test", h.test)):
        bias = P.predict_bias(rows, h.stats, h.item_bias, h.user_bias, "drop")
        naive = P.predict_naive(rows, h.stats, seed)
        for df in (_score(bias, "bias", part), _score(naive, "naive", part)):
            out = df if out is None else out.unionByName(df)
    return out


def cross_validate(spark: SparkSession, data_dir: str, folds: int = 5, seed=7, damping: float = 0.5) -> DataFrame:
    """Per fold: stderr bias model fitted on the other folds, scored on this one.

    All folds are fitted in one pass: each rating is copied to the folds it
    trains (folds - 1 copies), so the mean and both bias sides are grouped
    aggregates keyed by (fold, key) instead of one fit per fold.
    """
    r = P.fold_column(page_ratings(spark, data_dir), folds, seed).checkpoint(eager=True)
    others = F.filter(F.array(*[F.lit(f) for f in range(folds)]), lambda g: g != F.col("fold"))
    train = r.select("user_key", "biz_key", "stars", F.explode(others).alias("target"))
    mu = train.groupBy("target").agg(F.avg(F.col("stars").cast("double")).alias("mu"))
    t = train.join(F.broadcast(mu), "target")
    shrink = functools.partial(stderr_shrunk, damping=damping)
    d_item = F.col("stars") - F.col("mu")
    ib = (t.groupBy("target", "biz_key")
          .agg(F.count(F.lit(1)).alias("n"), F.avg(d_item).alias("m"), F.stddev_samp(d_item).alias("s"))
          .select("target", "biz_key", shrink(F.col("m"), F.col("s"), F.col("n")).alias("b_i")))
    d_user = F.col("stars") - F.col("mu") - F.col("b_i")
    ub = (t.join(ib, ["target", "biz_key"])
          .groupBy("target", "user_key")
          .agg(F.count(F.lit(1)).alias("n"), F.avg(d_user).alias("m"), F.stddev_samp(d_user).alias("s"))
          .select("target", "user_key", shrink(F.col("m"), F.col("s"), F.col("n")).alias("b_u")))
    held = r.withColumnRenamed("fold", "target")
    pred = (held.join(F.broadcast(mu), "target").join(ib, ["target", "biz_key"]).join(ub, ["target", "user_key"])
            .withColumn("prediction", F.col("mu") + F.col("b_i") + F.col("b_u")))
    err = M.error_summary(pred, by=["target"])
    fcp = M.concordant_pairs(pred, by=["target"]).select("target", "fcp")
    n_all = held.groupBy("target").agg(F.count(F.lit(1)).alias("_all"))
    return (n_all.join(err, "target", "left").join(fcp, "target", "left")
            .select(F.col("target").cast("int").alias("fold"), F.coalesce("n", F.lit(0)).alias("n_scored"),
                    (F.col("_all") - F.coalesce("n", F.lit(0))).alias("n_dropped"), "rmse", "mae", "fcp"))


# Reference SQL (DuckDB) over the view raw_page_ratings (see forkcast.plans.common).

_P = PAGE_RATINGS_CTE + "," + SPLIT_CTE + "," + stderr_bias_ctes("train", "t_") + "," + BIAS_PREDICTIONS_CTE

MAE_SQL = f"""
WITH {_P}
SELECT count(*) AS n, avg(abs(prediction - stars)) AS mae, sqrt(avg((prediction - stars) ^ 2)) AS rmse FROM p
"""

_DETAIL = """
d AS (SELECT user_key, biz_key, stars, prediction,
             row_number() OVER (PARTITION BY user_key ORDER BY prediction DESC, biz_key)::INT AS pred_rank,
             row_number() OVER (PARTITION BY user_key ORDER BY stars DESC, biz_key)::INT AS ideal_rank
      FROM p),
dd AS (SELECT *, stars / log2(1 + pred_rank) AS dcg_term, stars / log2(1 + ideal_rank) AS ideal_term FROM d)
"""

RANK_DETAIL_SQL = f"WITH {_P}, {_DETAIL} SELECT * FROM dd"

_WHOLE = """
nw AS (SELECT user_key, count(*) AS n_rows, sum(dcg_term) AS dcg, sum(ideal_term) AS idcg,
              sum(dcg_term) / sum(ideal_term) AS ndcg FROM dd GROUP BY user_key)
"""
_AT10 = """
nk AS (SELECT user_key, sum(CASE WHEN pred_rank <= 10 THEN dcg_term ELSE 0 END) AS dcg,
              sum(CASE WHEN ideal_rank <= 10 THEN ideal_term ELSE 0 END) AS idcg FROM dd GROUP BY user_key),
nk2 AS (SELECT *, dcg / idcg AS ndcg FROM nk)
"""

NDCG_BY_USER_SQL = f"WITH {_P}, {_DETAIL}, {_WHOLE} SELECT * FROM nw"

NDCG_AT_K_BY_USER_SQL = f"WITH {_P}, {_DETAIL}, {_AT10} SELECT * FROM nk2"

NDCG_LOSS_SQL = f"""
WITH {_P}, {_DETAIL}, {_WHOLE}, {_AT10}
SELECT count(*) AS n_users, 1 - avg(nw.ndcg) AS loss, 1 - avg(nk2.ndcg) AS loss_at_10
FROM nw JOIN nk2 USING (user_key)
"""

TOP_QUANTILE_LOSS_SQL = f"""
WITH {_P},
q AS (SELECT user_key, quantile_disc(prediction, 0.95) AS thr FROM p GROUP BY user_key),
s AS (SELECT p.* FROM p JOIN q USING (user_key) WHERE p.prediction >= q.thr)
SELECT count(*) AS n_selected, avg(stars::DOUBLE) AS mean_selected, 5 - avg(stars::DOUBLE) AS loss FROM s
"""

PREDICTION_SUMMARY_SQL = f"""
WITH {_P}
SELECT count(*) AS n, avg(stars::DOUBLE) AS rating_mean, stddev_samp(stars::DOUBLE) AS rating_sd,
       avg(prediction) AS prediction_mean, stddev_samp(prediction) AS prediction_sd FROM p
"""

CONCORDANT_PAIRS_SQL = f"""
WITH {_P},
pairs AS (SELECT a.prediction > b.prediction AS conc
          FROM p a JOIN p b ON a.user_key = b.user_key AND a.stars > b.stars)
SELECT count(*) FILTER (WHERE conc) AS n_concordant, count(*) FILTER (WHERE NOT conc) AS n_discordant,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE conc))::DOUBLE / count(*) END AS fcp
FROM pairs
"""

_NDCG10_OF = """
{name}_d AS (SELECT user_key, stars,
             row_number() OVER (PARTITION BY user_key ORDER BY prediction DESC, biz_key) AS pr,
             row_number() OVER (PARTITION BY user_key ORDER BY stars DESC, biz_key) AS ir FROM {src}),
{name}_u AS (SELECT user_key, sum(CASE WHEN pr <= 10 THEN stars / log2(1 + pr) ELSE 0 END)
                             / sum(CASE WHEN ir <= 10 THEN stars / log2(1 + ir) ELSE 0 END) AS ndcg
             FROM {name}_d GROUP BY user_key)
"""

BASELINE_BIAS_ROWS_SQL = f"""
WITH {PAGE_RATINGS_CTE}, {SPLIT_CTE}, {stderr_bias_ctes("train", "t_", 0.0, 0.0)},
ptr AS (SELECT s.user_key, s.biz_key, s.stars, m.mu + i.bias + u.bias AS prediction
        FROM train s JOIN t_ib i USING (biz_key) JOIN t_ub u USING (user_key), t_mu m),
pte AS (SELECT s.user_key, s.biz_key, s.stars, m.mu + i.bias + u.bias AS prediction
        FROM test s JOIN t_ib i USING (biz_key) JOIN t_ub u USING (user_key), t_mu m),
{_NDCG10_OF.format(name="a", src="ptr")}, {_NDCG10_OF.format(name="b", src="pte")}
SELECT 'bias' AS baseline, 'train' AS part, count(*) AS n, sqrt(avg((prediction - stars) ^ 2)) AS rmse,
       1 - (SELECT avg(ndcg) FROM a_u) AS ndcg10_loss FROM ptr
UNION ALL
SELECT 'bias', 'test', count(*), sqrt(avg((prediction - stars) ^ 2)), 1 - (SELECT avg(ndcg) FROM b_u) FROM pte
"""

CROSS_VALIDATE_SQL = f"""
WITH {PAGE_RATINGS_CTE},
fr AS (SELECT *, floor(5 * CAST(('0x' || substr(md5(concat_ws(':', 7, user_key, biz_key)), 1, 8)) AS BIGINT)
                      / 4294967296.0)::INT AS fold FROM r),
tr AS (SELECT f.f AS target, fr.* FROM fr, range(5) f(f) WHERE fr.fold <> f.f),
mu AS (SELECT target, avg(stars::DOUBLE) AS mu FROM tr GROUP BY target),
ib AS (SELECT target, biz_key, avg(d) / (1 + (0.5 + coalesce(stddev_samp(d), 2147483647.0)) / sqrt(count(*))) AS bias
       FROM (SELECT tr.target, biz_key, stars - mu AS d FROM tr JOIN mu USING (target)) GROUP BY target, biz_key),
ub AS (SELECT target, user_key,
              avg(d) / (1 + (0.5 + coalesce(stddev_samp(d), 2147483647.0)) / sqrt(count(*))) AS bias
       FROM (SELECT tr.target, user_key, stars - mu - ib.bias AS d
             FROM tr JOIN mu USING (target) JOIN ib USING (target, biz_key)) GROUP BY target, user_key),
p AS (SELECT fr.fold, fr.user_key, fr.biz_key, fr.stars, mu.mu + ib.bias + ub.bias AS prediction
      FROM fr JOIN mu ON mu.target = fr.fold JOIN ib ON ib.target = fr.fold AND ib.biz_key = fr.biz_key
      JOIN ub ON ub.target = fr.fold AND ub.user_key = fr.user_key),
pairs AS (SELECT a.fold, a.prediction > b.prediction AS conc FROM p a JOIN p b
          ON a.fold = b.fold AND a.user_key = b.user_key AND a.stars > b.stars),
fcp AS (SELECT fold, (count(*) FILTER (WHERE conc))::DOUBLE / count(*) AS fcp FROM pairs GROUP BY fold),
n AS (SELECT fold, count(*) AS n_all FROM fr GROUP BY fold)
SELECT p.fold, count(*) AS n_scored, any_value(n.n_all) - count(*) AS n_dropped,
       sqrt(avg((prediction - stars) ^ 2)) AS rmse, avg(abs(prediction - stars)) AS mae, any_value(fcp.fcp) AS fcp
FROM p JOIN n USING (fold) LEFT JOIN fcp USING (fold) GROUP BY p.fold
"""
