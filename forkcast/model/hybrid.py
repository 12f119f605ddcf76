"""Hybrid recommender: global mean, item and user biases, and ALS factors of
the residuals.

The model is a set of tables plus its parameters. Biases are fitted in one
pass (items, then users after removing item bias) in the standard-error or
the count form, or left out. The factorization is ALS (MLlib's, or for explicit
ratings ``forkcast.operators.least_squares`` from MLlib's start) on dense
integer ids from the distributed dictionaries; its block counts, seed and
checkpoint interval are exposed, and long fits checkpoint into the
session's shared checkpoint folder.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field, replace

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkcast.functions.columns import dot
from forkcast.operators import bias as B
from forkcast.operators.least_squares import alternate
from forkcast.operators.ratings import build_dictionary
from forkcast.session import shared_dir
from forkcast.sources.tables import write_parquet


@dataclass
class HybridParams:
    bias: str = "stderr"            # 'stderr', 'count' or 'none'
    item_damping: float = 0.5
    user_damping: float = 0.5
    factorize: bool = True
    rank: int = 10
    max_iter: int = 10
    reg_param: float = 0.1
    nonnegative: bool = False
    implicit: bool = False
    alpha: float = 1.0
    seed: int = 42
    num_blocks: int | None = None   # user and item blocks of ALS; None: by the number of ratings
    storage_level: str = "MEMORY_AND_DISK"
    checkpoint_interval: int = 10
    user_col: str = "user_key"
    item_col: str = "biz_key"
    rating_col: str = "stars"


@dataclass
class HybridModel:
    params: HybridParams
    stats: DataFrame                      # mu, sd, n (plus res_mean, res_sd)
    item_bias: DataFrame                  # item key, n_ratings, bias
    user_bias: DataFrame                  # user key, n_ratings, bias
    item_factors: DataFrame | None = None  # item key, features array<float>
    user_factors: DataFrame | None = None  # user key, features array<float>

    def predict(self, pairs: DataFrame, unknown: str = "drop") -> DataFrame:
        """mu + b_i + b_u (+ p . q); rows whose user or item is unknown are
        dropped (unknown='drop') or scored with zero bias and no factor term
        (unknown='zero')."""
        p = self.params
        how = "inner" if unknown == "drop" else "left"
        ib = self.item_bias.select(p.item_col, F.col("bias").alias("_bi"))
        ub = self.user_bias.select(p.user_col, F.col("bias").alias("_bu"))
        out = (pairs.join(ib, p.item_col, how).join(ub, p.user_col, how)
               .crossJoin(F.broadcast(self.stats.select(F.col("mu").alias("_mu")))))
        pred = F.col("_mu") + F.coalesce("_bi", F.lit(0.0)) + F.coalesce("_bu", F.lit(0.0))
        if self.item_factors is not None and p.factorize:
            itf = self.item_factors.select(p.item_col, F.col("features").alias("_q"))
            uf = self.user_factors.select(p.user_col, F.col("features").alias("_p"))
            out = out.join(itf, p.item_col, how).join(uf, p.user_col, how)
            pred = pred + F.coalesce(dot("_p", "_q"), F.lit(0.0))
        return out.withColumn("prediction", pred).drop("_bi", "_bu", "_mu", "_p", "_q")

    def save(self, path: str) -> str:
        spark = self.stats.sparkSession
        write_parquet(self.stats, f"{path}/stats")
        write_parquet(self.item_bias, f"{path}/item_bias")
        write_parquet(self.user_bias, f"{path}/user_bias")
        if self.item_factors is not None:
            write_parquet(self.item_factors, f"{path}/item_factors")
            write_parquet(self.user_factors, f"{path}/user_factors")
        spark.createDataFrame([(json.dumps(asdict(self.params)),)], "params string") \
            .write.mode("errorifexists").parquet(f"{path}/params")
        return path

    @staticmethod
    def load(spark: SparkSession, path: str) -> "HybridModel":
        params = HybridParams(**json.loads(spark.read.parquet(f"{path}/params").first()["params"]))
        factors = params.factorize
        return HybridModel(
            params, spark.read.parquet(f"{path}/stats"), spark.read.parquet(f"{path}/item_bias"),
            spark.read.parquet(f"{path}/user_bias"),
            spark.read.parquet(f"{path}/item_factors") if factors else None,
            spark.read.parquet(f"{path}/user_factors") if factors else None)


def _biases(ratings: DataFrame, stats: DataFrame, p: HybridParams) -> tuple[DataFrame, DataFrame]:
    u, i, r = p.user_col, p.item_col, p.rating_col
    if p.bias == "stderr":
        ib = B.item_bias_stderr(ratings, stats, p.item_damping, i, r)
        ub = B.user_bias_stderr(ratings, stats, ib, p.user_damping, u, i, r)
    elif p.bias == "count":
        ib = B.item_bias_count(ratings, stats, p.item_damping, i, r)
        ub = B.user_bias_count(ratings, stats, ib, p.user_damping, u, i, r)
    else:
        ib = ratings.groupBy(i).agg(F.count(F.lit(1)).alias("n_ratings")).withColumn("bias", F.lit(0.0))
        ub = ratings.groupBy(u).agg(F.count(F.lit(1)).alias("n_ratings")).withColumn("bias", F.lit(0.0))
    return ib.select(i, "n_ratings", "bias"), ub.select(u, "n_ratings", "bias")


@dataclass
class _Prepared:
    model: HybridModel
    residuals: DataFrame
    users: DataFrame
    items: DataFrame
    encoded: dict = field(default_factory=dict)  # ratings by integer ids, for explicit and implicit fits
    starts: dict = field(default_factory=dict)   # first vectors of both sides, by what they depend on


def _prepare(ratings: DataFrame, p: HybridParams, center: bool, reuse: bool = False) -> _Prepared:
    """Statistics, biases, residuals and id dictionaries: everything ALS needs.

    With ``reuse`` (several fits will read them) the residuals are checkpointed.
    """
    spark = ratings.sparkSession
    shared_dir(spark)  # makes sure ALS has a checkpoint folder
    u, i, r = p.user_col, p.item_col, p.rating_col
    data = ratings.select(u, i, r).checkpoint(eager=True)
    stats = B.rating_stats(data, r)
    if not center:
        stats = stats.withColumn("mu", F.lit(0.0))
    ib, ub = _biases(data, stats, p)
    ib = ib.checkpoint(eager=True)
    ub = ub.checkpoint(eager=True)
    res = B.residuals(data, stats, ib, ub, u, i, r)
    stats = stats.crossJoin(B.residual_stats(res)).checkpoint(eager=True)
    model = HybridModel(p, stats, ib, ub)
    if not p.factorize:
        return _Prepared(model, res, None, None)
    users = build_dictionary(data, u).select(F.col("key").alias(u), F.col("id").alias("_uid"))
    items = build_dictionary(data, i).select(F.col("key").alias(i), F.col("id").alias("_iid"))
    return _Prepared(model, res.checkpoint(eager=True) if reuse else res, users, items)


def als_blocks(n_ratings: int) -> int:
    """Blocks per side, which bound the tasks ALS can use: about one for every
    half million ratings, and no fewer than MLlib's ten."""
    return max(10, -(-n_ratings // 500_000))


def _factorize(prep: _Prepared, p: HybridParams) -> HybridModel:
    """ALS on the prepared residuals (or ratings, for implicit feedback)."""
    spark = prep.residuals.sparkSession
    u, i, r = p.user_col, p.item_col, p.rating_col
    model = HybridModel(p, prep.model.stats, prep.model.item_bias, prep.model.user_bias)
    if p.implicit not in prep.encoded:
        target = F.col(r).cast("float") if p.implicit else F.col("residual").cast("float")
        prep.encoded[p.implicit] = (prep.residuals.join(prep.users, u).join(prep.items, i)
                                    .select("_uid", "_iid", target.alias("_r")).checkpoint())
    train = prep.encoded[p.implicit]
    if train.isEmpty():
        # Nothing to factorize: empty factor tables keep the model usable.
        empty = "features array<float>"
        model.user_factors = spark.createDataFrame([], f"{u} string, {empty}")
        model.item_factors = spark.createDataFrame([], f"{i} string, {empty}")
        return model
    # Explicit ratings are solved by list length; MLlib, whose systems are as large as the rank, gives the start.
    by_list = not (p.nonnegative or p.implicit) and p.reg_param > 0
    als = ALS(rank=p.rank, maxIter=0 if by_list else p.max_iter, regParam=p.reg_param, userCol="_uid", itemCol="_iid",
              ratingCol="_r", nonnegative=p.nonnegative, implicitPrefs=p.implicit, alpha=p.alpha,
              seed=p.seed, checkpointInterval=p.checkpoint_interval, coldStartStrategy="drop")
    blocks = p.num_blocks or als_blocks(prep.model.stats.first()["n"])
    als = (als.setNumUserBlocks(blocks).setNumItemBlocks(blocks)
           .setIntermediateStorageLevel(p.storage_level).setFinalStorageLevel(p.storage_level))
    start = (p.rank, p.seed, blocks)
    if by_list and start in prep.starts:
        users, items = prep.starts[start]
    else:
        fitted = als.fit(train)
        users, items = fitted.userFactors, fitted.itemFactors
    if by_list:
        prep.starts[start] = users, items
        users, items = alternate(train.toDF("user", "item", "rating"), users, items, p.reg_param, p.max_iter)
    model.user_factors = (users.join(prep.users, F.col("id") == F.col("_uid")).select(u, "features")
                          .checkpoint(eager=True))
    model.item_factors = (items.join(prep.items, F.col("id") == F.col("_iid")).select(i, "features")
                          .checkpoint(eager=True))
    return model


def fit_hybrid(ratings: DataFrame, params: HybridParams | None = None, center: bool = True) -> HybridModel:
    """Fit biases, then ALS on the residuals (or on the ratings when
    ``center`` is False and biases are off)."""
    p = params or HybridParams()
    prep = _prepare(ratings, p, center)
    return prep.model if not p.factorize else _factorize(prep, p)


def fit_sweep(ratings: DataFrame, params: list[HybridParams], center: bool = True) -> list[HybridModel]:
    """Fit several settings that differ only in their factorization (rank,
    regularization, iterations, constraints): the biases, residuals and id
    dictionaries are computed once and shared by every fit, and so are the
    first vectors of fits that have the same rank and seed."""
    if not params:
        return []
    prep = _prepare(ratings, replace(params[0], factorize=True), center, reuse=len(params) > 1)
    return [_factorize(prep, p) for p in params]


def side_table(model: HybridModel, with_bias: bool = True, with_count: bool = True) -> DataFrame:
    """(side, key, [bias], [n_ratings], features) for both sides of a model."""
    p = model.params
    parts = []
    for side, key, bias_t, fac in (("user", p.user_col, model.user_bias, model.user_factors),
                                   ("item", p.item_col, model.item_bias, model.item_factors)):
        cols = [F.lit(side).alias("side"), F.col(key).alias("key")]
        if with_bias:
            cols.append("bias")
        if with_count:
            cols.append("n_ratings")
        cols.append("features")
        parts.append(bias_t.join(fac, key).select(*cols))
    return parts[0].unionByName(parts[1])
