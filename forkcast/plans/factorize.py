"""Factorization jobs: fit, publish, evaluate and sweep the hybrid model."""

from __future__ import annotations

import hashlib
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkcast.model.hybrid import HybridModel, HybridParams, fit_hybrid, fit_sweep, side_table
from forkcast.operators import metrics as M
from forkcast.operators import predict as P
from forkcast.operators.ratings import apply_edits, filter_support
from forkcast.plans.common import PAGE_RATINGS_CTE, page_ratings
from forkcast.session import new_output_dir
from forkcast.sources.tables import read_table, write_parquet

PUBLISH_PARAMS = HybridParams(bias="stderr", rank=158, reg_param=0.01, max_iter=10, seed=42)


def _supported(spark: SparkSession, data_dir: str, user_gt: int, item_gt: int) -> DataFrame:
    return filter_support(page_ratings(spark, data_dir), user_gt, item_gt)


def publish(model: HybridModel, spark: SparkSession, job: str, out_dir: str | None) -> tuple[str, HybridModel]:
    """Save a model's tables (factors, biases, statistics, parameters) and load them back."""
    path = model.save(new_output_dir(spark, job, out_dir))
    return path, HybridModel.load(spark, path)


def fit_served_model(spark: SparkSession, data_dir: str) -> HybridModel:
    """The served model: users with more than 1 and businesses with more than 9 ratings."""
    return fit_hybrid(_supported(spark, data_dir, 1, 9), PUBLISH_PARAMS)


def fit_publish_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the served model on well-supported page ratings and publish its tables.

    Users with more than 1 and businesses with more than 9 ratings (one
    pass); stderr biases; ALS rank 158, regularization 0.01, 10 iterations.
    """
    _, loaded = publish(fit_served_model(spark, data_dir), spark, "published_model", out_dir)
    return side_table(loaded).select("side", "key", "bias", "n_ratings", "features")


def fit_plain_als(spark: SparkSession, data_dir: str) -> DataFrame:
    """ALS on the ratings themselves: no mean, no biases (rank 10, reg 0.1)."""
    params = HybridParams(bias="none", rank=10, reg_param=0.1, max_iter=10, seed=42)
    model = fit_hybrid(page_ratings(spark, data_dir), params, center=False)
    return side_table(model, with_bias=False).select("side", "key", "n_ratings", "features")


def fit_nonnegative_als(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stderr biases plus non-negative residual factors (rank 76, reg 0.7) on users
    and businesses with more than 10 ratings."""
    params = HybridParams(bias="stderr", rank=76, reg_param=0.7, max_iter=10, nonnegative=True, seed=42)
    model = fit_hybrid(_supported(spark, data_dir, 10, 10), params)
    return side_table(model, with_count=False).select("side", "key", "bias", "features")


def fit_implicit_als(spark: SparkSession, data_dir: str) -> DataFrame:
    """Implicit-feedback ALS with stars as confidences (alpha 1, rank 10, reg 0.1)."""
    params = HybridParams(bias="none", rank=10, reg_param=0.1, max_iter=10, implicit=True, alpha=1.0, seed=42)
    model = fit_hybrid(page_ratings(spark, data_dir), params, center=False)
    return side_table(model, with_bias=False).select("side", "key", "n_ratings", "features")


def _part_report(model: HybridModel, rows: DataFrame, part: str) -> DataFrame:
    pred = model.predict(rows, "drop").checkpoint()
    n_all = rows.agg(F.count(F.lit(1)).alias("_all"))
    size = pred.agg(F.count(F.lit(1)).alias("n_ratings"), F.count_distinct("user_key").alias("n_users"),
                    F.count_distinct("biz_key").alias("n_items"))
    summary = M.prediction_summary(pred).drop("n")
    err = M.error_summary(pred).select("rmse")
    loss = M.ndcg_loss(pred, k=10).select(F.col("loss").alias("ndcg10_loss"))
    return (n_all.crossJoin(size).crossJoin(summary).crossJoin(err).crossJoin(loss)
            .select(F.lit(part).alias("part"), (F.col("_all") - F.col("n_ratings")).alias("n_dropped"),
                    "n_ratings", "n_users", "n_items", "rating_mean", "rating_sd", "prediction_mean",
                    "prediction_sd", "rmse", "ndcg10_loss"))


def evaluate_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit stderr biases + non-negative rank-76 factors on 75% of well-supported
    ratings; report size, error and NDCG@10 loss on both parts."""
    r = _supported(spark, data_dir, 10, 10)
    train, test = P.split_ratings(r, 0.75, 42)
    params = HybridParams(bias="stderr", rank=76, reg_param=0.7, max_iter=10, nonnegative=True, seed=42)
    model = fit_hybrid(train, params)
    return _part_report(model, train, "train").unionByName(_part_report(model, test, "test"))


SWEEP_RANKS = (1, 5, 10, 25, 50, 100, 175, 250)
SWEEP_REGULARIZATION = (0.001, 0.0025, 0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1.0)
_BIAS_SETTINGS = {"bias", "item_damping", "user_damping", "factorize"}
_COLUMN_TYPES = {bool: "boolean", int: "int", float: "double", str: "string"}


def _ndcg10(model: HybridModel, rows: DataFrame) -> float:
    return M.ndcg_loss(model.predict(rows, "drop"), k=10).first()["loss"]


def _rmse(model: HybridModel, rows: DataFrame) -> float:
    return M.error_summary(model.predict(rows, "drop")).first()["rmse"]


def validation_curve(train: DataFrame, test: DataFrame, setting: str, values, params: HybridParams,
                     base: HybridParams, score=_rmse, name: str = "rmse") -> DataFrame:
    """One row per value of any one model setting: the score (lower is better) on
    both parts, the same for the ``base`` model, and which value is best.

    Settings of the factorization share one computation of the biases. A part
    without scored rows has NULL scores.
    """
    train, test = train.checkpoint(), test.checkpoint()
    fitted = fit_hybrid(train, base)
    base_train, base_test = score(fitted, train), score(fitted, test)
    points = [replace(params, **{setting: v}) for v in values]
    models = (fit_hybrid(train, p) for p in points) if setting in _BIAS_SETTINGS else fit_sweep(train, points)
    rows = [(v, score(m, train), score(m, test)) for v, m in zip(values, models)]
    best = min((x for x in rows if x[2] is not None), key=lambda x: (x[2], x[0]), default=(None,))[0]

    def gap(a, b):
        return None if a is None or b is None else a - b

    out = [(v, a, b, base_train, base_test, gap(a, base_train), gap(b, base_test), v == best) for v, a, b in rows]
    return train.sparkSession.createDataFrame(
        out, f"{setting} {_COLUMN_TYPES[type(values[0])]}, train_{name} double, test_{name} double, "
             "base_train double, base_test double, gap_train double, gap_test double, is_best boolean")


def validation_curve_rank(spark: SparkSession, data_dir: str, ranks=SWEEP_RANKS) -> DataFrame:
    """NDCG@10 loss on train and test for each factorization rank, against the
    bias-only baseline, and the best rank."""
    train, test = P.split_ratings(_supported(spark, data_dir, 10, 10), 0.75, 42)
    return validation_curve(train, test, "rank", ranks, HybridParams(bias="stderr", reg_param=0.1, max_iter=10, seed=42),
                            HybridParams(bias="stderr", factorize=False), _ndcg10, "loss")


def validation_curve_regularization(spark: SparkSession, data_dir: str, values=SWEEP_REGULARIZATION,
                                    rank: int = 250) -> DataFrame:
    """RMSE on two halves of the well-supported ratings for each regularization of
    the hybrid model (both dampings 2), against undamped biases alone."""
    train, test = P.split_ratings(_supported(spark, data_dir, 10, 10), 0.5, 42)
    params = HybridParams(bias="stderr", item_damping=2.0, user_damping=2.0, rank=rank, max_iter=10, seed=42)
    base = HybridParams(bias="stderr", item_damping=0.0, user_damping=0.0, factorize=False)
    return validation_curve(train, test, "reg_param", values, params, base)


# Range of each searched setting: (kind, lowest, highest).
SEARCH_SPACE = {
    "rank": ("int", 1, 250),
    "reg_param": ("log", 0.001, 5.0),
    "item_damping": ("log", 0.001, 10.0),
    "user_damping": ("log", 0.001, 10.0),
    "max_iter": ("int_log", 1, 15),
}


def draw_value(u: float, kind: str, low: float, high: float) -> float | int:
    """The value at ``u`` (0 to 1) of an integer-uniform ('int'), log-uniform
    ('log') or integer-log-uniform ('int_log') range, both ends included."""
    if kind == "int":
        return min(low + int(u * (high - low + 1)), high)
    if kind == "log":
        return low * (high / low) ** u
    # Each whole number has the share of the logarithmic range from itself to the next one.
    return min(int(low * ((high + 1) / low) ** u), high)


def draw_points(n: int, seed: int = 42, space: dict = SEARCH_SPACE) -> list[dict]:
    """n settings drawn from the search space by a seeded hash (reproducible)."""
    def u(i: int, name: str) -> float:
        return int(hashlib.md5(f"{seed}:{i}:{name}".encode()).hexdigest()[:8], 16) / 2**32

    return [{name: draw_value(u(i, name), *bounds) for name, bounds in space.items()} for i in range(n)]


def score_setting(train: DataFrame, valid: DataFrame, point: dict, seed: int = 42) -> float:
    """Fit the hybrid model at one setting and return its validation NDCG@10 loss."""
    params = HybridParams(bias="stderr", rank=int(point["rank"]), reg_param=float(point["reg_param"]),
                          item_damping=float(point["item_damping"]), user_damping=float(point["user_damping"]),
                          max_iter=int(point.get("max_iter", 10)), seed=seed)
    return _ndcg10(fit_hybrid(train, params), valid)


def random_search(spark: SparkSession, data_dir: str, n: int = 10, seed: int = 42) -> DataFrame:
    """Score randomly drawn hybrid settings, one fit per point, on a validation split
    of users and businesses with more than 9 ratings."""
    r = _supported(spark, data_dir, 9, 9)
    train, valid = P.split_ratings(r, 0.75, seed)
    train = train.checkpoint(eager=True)
    valid = valid.checkpoint(eager=True)
    rows = []
    for i, pt in enumerate(draw_points(n, seed)):
        rows.append((i, pt["rank"], pt["reg_param"], pt["item_damping"], pt["user_damping"], pt["max_iter"],
                     score_setting(train, valid, pt, seed)))
    return spark.createDataFrame(rows, "trial_no int, rank int, reg_param double, item_damping double, "
                                       "user_damping double, max_iter int, loss double")


def retrain(spark: SparkSession, data_dir: str, out_dir: str | None = None,
            params: HybridParams = PUBLISH_PARAMS) -> tuple[str, DataFrame, HybridModel]:
    """Merges visitors' rating edits into the page ratings, stores the merged
    table, refits and publishes the served model on it. Returns the run's folder,
    the stored ratings and the published model."""
    base = page_ratings(spark, data_dir)
    edits = read_table(spark, data_dir, "rating_edits", ["edit_id", "visitor_key", "biz_key", "stars", "edited_at"])
    merged = apply_edits(base, edits.dropDuplicates(["edit_id"]))
    folder = new_output_dir(spark, "edited_ratings", out_dir)
    write_parquet(merged, folder + "/ratings")
    stored = spark.read.parquet(folder + "/ratings")
    fit_hybrid(filter_support(stored, 1, 9), params).save(folder + "/model")
    return folder, stored, HybridModel.load(spark, folder + "/model")


def retrain_with_edits(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The page ratings merged with visitors' edits, after retraining on them."""
    return retrain(spark, data_dir, out_dir)[1]


# Reference SQL (DuckDB) over the stored tables plus the view raw_page_ratings.

RETRAIN_WITH_EDITS_SQL = f"""
WITH {PAGE_RATINGS_CTE},
e AS (SELECT DISTINCT edit_id, visitor_key, biz_key, stars, edited_at FROM rating_edits),
w AS (SELECT visitor_key AS user_key, biz_key, stars FROM e
      QUALIFY row_number() OVER (PARTITION BY visitor_key, biz_key ORDER BY edited_at DESC, edit_id DESC) = 1)
SELECT user_key, biz_key, stars::INT AS stars, 'pages' AS source FROM r
WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.user_key = r.user_key AND w.biz_key = r.biz_key)
UNION ALL
SELECT user_key, biz_key, stars::INT, 'edits' FROM w WHERE stars BETWEEN 1 AND 5
"""
