"""Train/test splits and predictions of the bias, hybrid, plain and naive models."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkcast.functions.columns import TWO_POW_32, dot, split_hash


def with_split_hash(ratings: DataFrame, seed=42, user_col: str = "user_key", item_col: str = "biz_key",
                    name: str = "h") -> DataFrame:
    return ratings.withColumn(name, split_hash(seed, user_col, item_col))


def split_ratings(ratings: DataFrame, train_frac: float = 0.75, seed=42, user_col: str = "user_key",
                  item_col: str = "biz_key") -> tuple[DataFrame, DataFrame]:
    """Disjoint train and test parts from a hash of the keys (partition independent)."""
    hashed = with_split_hash(ratings, seed, user_col, item_col, "_h")
    train = hashed.where(F.col("_h") < train_frac).drop("_h")
    test = hashed.where(F.col("_h") >= train_frac).drop("_h")
    return train, test


def fold_column(ratings: DataFrame, folds: int = 5, seed=7, user_col: str = "user_key",
                item_col: str = "biz_key") -> DataFrame:
    """Adds fold = floor(folds * h) from the key hash."""
    return ratings.withColumn("fold", F.floor(F.lit(folds) * split_hash(seed, user_col, item_col)).cast("int"))


def predict_bias(pairs: DataFrame, stats: DataFrame, item_bias: DataFrame, user_bias: DataFrame,
                 unknown: str = "drop", user_col: str = "user_key", item_col: str = "biz_key") -> DataFrame:
    """prediction = mu + b_i + b_u.

    unknown='drop' removes pairs whose user or item has no bias;
    unknown='zero' keeps them with a bias of 0.
    """
    how = "inner" if unknown == "drop" else "left"
    ib = item_bias.select(item_col, F.col("bias").alias("_bi"))
    ub = user_bias.select(user_col, F.col("bias").alias("_bu"))
    out = pairs.join(ib, item_col, how).join(ub, user_col, how)
    out = out.crossJoin(F.broadcast(stats.select(F.col("mu").alias("_mu"))))
    pred = F.col("_mu") + F.coalesce(F.col("_bi"), F.lit(0.0)) + F.coalesce(F.col("_bu"), F.lit(0.0))
    return out.withColumn("prediction", pred).drop("_bi", "_bu", "_mu")


def predict_hybrid(pairs: DataFrame, stats: DataFrame, item_bias: DataFrame, user_bias: DataFrame,
                   user_factors: DataFrame, item_factors: DataFrame,
                   user_col: str = "user_key", item_col: str = "biz_key") -> DataFrame:
    """prediction = mu + b_u + b_i + p_u . q_i (not clamped); unknown keys are dropped."""
    base = predict_bias(pairs, stats, item_bias, user_bias, "drop", user_col, item_col)
    uf = user_factors.select(user_col, F.col("features").alias("_p"))
    itf = item_factors.select(item_col, F.col("features").alias("_q"))
    return (base.join(itf, item_col).join(uf, user_col)
            .withColumn("prediction", F.col("prediction") + dot("_p", "_q")).drop("_p", "_q"))


def predict_plain(pairs: DataFrame, user_factors: DataFrame, item_factors: DataFrame,
                  user_col: str = "user_key", item_col: str = "biz_key") -> DataFrame:
    """prediction = p_u . q_i; pairs without both factors are dropped."""
    uf = user_factors.select(user_col, F.col("features").alias("_p"))
    itf = item_factors.select(item_col, F.col("features").alias("_q"))
    return (pairs.join(itf, item_col).join(uf, user_col)
            .withColumn("prediction", dot("_p", "_q")).drop("_p", "_q"))


def gaussian_noise(seed, *cols: str) -> F.Column:
    """Standard normal draw per row from two key hashes (Box-Muller).

    Depends only on the seed and the row's keys, so it is reproducible
    whatever the partitioning.
    """
    u1 = (F.conv(F.substring(F.md5(F.concat_ws(":", F.lit(f"{seed}:a"), *[F.col(c) for c in cols])), 1, 8),
                 16, 10).cast("double") + F.lit(0.5)) / F.lit(TWO_POW_32)
    u2 = split_hash(f"{seed}:b", *cols)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def predict_naive(pairs: DataFrame, stats: DataFrame, seed=42, scale: str = "sd",
                  user_col: str = "user_key", item_col: str = "biz_key") -> DataFrame:
    """prediction = mu + s * z with z standard normal; s is the training sd, or 1."""
    st = stats.select(F.col("mu").alias("_mu"), F.col("sd").alias("_sd"))
    s = F.col("_sd") if scale == "sd" else F.lit(1.0)
    return (pairs.crossJoin(F.broadcast(st))
            .withColumn("prediction", F.col("_mu") + s * gaussian_noise(seed, user_col, item_col))
            .drop("_mu", "_sd"))


def discount_predictions(predictions: DataFrame, counts: DataFrame, exponent: float = 0.5,
                         item_col: str = "biz_key", count_col: str = "n_train") -> DataFrame:
    """discounted = prediction * (1 - n^(-exponent)) with n the item's training count."""
    out = predictions.join(counts.select(item_col, count_col), item_col)
    return out.withColumn("discounted", F.col("prediction")
                          * (F.lit(1.0) - F.pow(F.col(count_col).cast("double"), F.lit(-float(exponent)))))


def support_discount(ratings: DataFrame, item_col: str = "biz_key") -> DataFrame:
    """Per item: n_ratings and 1 - 1/sqrt(n)."""
    return (ratings.groupBy(item_col).agg(F.count(F.lit(1)).alias("n_ratings"))
            .withColumn("discount", F.lit(1.0) - F.lit(1.0) / F.sqrt(F.col("n_ratings").cast("double"))))
