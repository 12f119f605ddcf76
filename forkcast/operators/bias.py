"""Global statistics, item and user biases, residuals and stand-in factors.

Biases are fitted in one pass: items first, with d = r - mu, then users with
d = r - mu - b_i. The global statistics are one-row tables, joined with a
broadcast cross join; per-item tables are joined by key and left to adaptive
execution, which broadcasts them when their measured size is small and splits
skewed partitions otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkcast.functions.columns import stderr_shrunk


def rating_stats(ratings: DataFrame, rating_col: str = "stars") -> DataFrame:
    """One row: mu (mean rating), sd (sample deviation) and n."""
    r = F.col(rating_col).cast("double")
    return ratings.agg(F.avg(r).alias("mu"), F.stddev_samp(r).alias("sd"), F.count(r).alias("n"))


def _with_mu(ratings: DataFrame, stats: DataFrame) -> DataFrame:
    # stats is a single-row aggregate: broadcasting it is bounded by construction.
    return ratings.crossJoin(F.broadcast(stats.select("mu")))


def item_bias_stderr(ratings: DataFrame, stats: DataFrame, damping: float = 0.5,
                     item_col: str = "biz_key", rating_col: str = "stars") -> DataFrame:
    """Per item: n, mean_d, sd_d and the standard-error shrunk bias."""
    d = F.col(rating_col).cast("double") - F.col("mu")
    return (_with_mu(ratings, stats)
            .groupBy(item_col)
            .agg(F.count(F.lit(1)).alias("n_ratings"), F.avg(d).alias("mean_d"), F.stddev_samp(d).alias("sd_d"))
            .withColumn("bias", stderr_shrunk(F.col("mean_d"), F.col("sd_d"), F.col("n_ratings"), damping)))


def user_bias_stderr(ratings: DataFrame, stats: DataFrame, item_bias: DataFrame, damping: float = 0.5,
                     user_col: str = "user_key", item_col: str = "biz_key",
                     rating_col: str = "stars") -> DataFrame:
    """Per user, after removing each row's item bias (0 for unknown items)."""
    ib = item_bias.select(item_col, F.col("bias").alias("_bi"))
    d = F.col(rating_col).cast("double") - F.col("mu") - F.coalesce(F.col("_bi"), F.lit(0.0))
    return (_with_mu(ratings, stats).join(ib, item_col, "left")
            .groupBy(user_col)
            .agg(F.count(F.lit(1)).alias("n_ratings"), F.avg(d).alias("mean_d"), F.stddev_samp(d).alias("sd_d"))
            .withColumn("bias", stderr_shrunk(F.col("mean_d"), F.col("sd_d"), F.col("n_ratings"), damping)))


def item_bias_count(ratings: DataFrame, stats: DataFrame, damping: float = 25.0,
                    item_col: str = "biz_key", rating_col: str = "stars") -> DataFrame:
    """Per item: sum(r - mu) / (damping + n)."""
    d = F.col(rating_col).cast("double") - F.col("mu")
    return (_with_mu(ratings, stats).groupBy(item_col)
            .agg(F.count(F.lit(1)).alias("n_ratings"), F.sum(d).alias("_s"))
            .withColumn("bias", F.col("_s") / (F.lit(float(damping)) + F.col("n_ratings")))
            .drop("_s"))


def user_bias_count(ratings: DataFrame, stats: DataFrame, item_bias: DataFrame, damping: float = 10.0,
                    user_col: str = "user_key", item_col: str = "biz_key",
                    rating_col: str = "stars") -> DataFrame:
    """Per user: sum(r - mu - b_i) / (damping + n)."""
    ib = item_bias.select(item_col, F.col("bias").alias("_bi"))
    d = F.col(rating_col).cast("double") - F.col("mu") - F.coalesce(F.col("_bi"), F.lit(0.0))
    return (_with_mu(ratings, stats).join(ib, item_col, "left").groupBy(user_col)
            .agg(F.count(F.lit(1)).alias("n_ratings"), F.sum(d).alias("_s"))
            .withColumn("bias", F.col("_s") / (F.lit(float(damping)) + F.col("n_ratings")))
            .drop("_s"))


def residuals(ratings: DataFrame, stats: DataFrame, item_bias: DataFrame, user_bias: DataFrame,
              user_col: str = "user_key", item_col: str = "biz_key", rating_col: str = "stars") -> DataFrame:
    """Adds residual = r - mu - b_i - b_u (biases of unknown keys count as 0)."""
    ib = item_bias.select(item_col, F.col("bias").alias("_bi"))
    ub = user_bias.select(user_col, F.col("bias").alias("_bu"))
    res = (F.col(rating_col).cast("double") - F.col("mu") - F.coalesce(F.col("_bi"), F.lit(0.0))
           - F.coalesce(F.col("_bu"), F.lit(0.0)))
    return (_with_mu(ratings, stats).join(ib, item_col, "left").join(ub, user_col, "left")
            .withColumn("residual", res).drop("_bi", "_bu", "mu"))


def residual_stats(res: DataFrame, col: str = "residual") -> DataFrame:
    """One row: res_mean and res_sd (sample) of the residuals."""
    return res.agg(F.avg(col).alias("res_mean"), F.stddev_samp(col).alias("res_sd"))


def standin_factors(ratings: DataFrame, stats: DataFrame, key: str,
                    rating_col: str = "stars") -> DataFrame:
    """Two-dimensional profile vectors (m - mu, f5 - f1) per entity.

    m is the entity's mean rating, f5 and f1 the shares of its ratings with
    5 and with 1 star. Used where a factorization is not the point of the
    job, so that the jobs downstream of factors stay exact and checkable.
    """
    r = F.col(rating_col)
    agg = (ratings.groupBy(key)
           .agg(F.count(F.lit(1)).alias("n_ratings"), F.avg(r.cast("double")).alias("_m"),
                F.avg(F.when(r == 5, 1.0).otherwise(0.0)).alias("_f5"),
                F.avg(F.when(r == 1, 1.0).otherwise(0.0)).alias("_f1")))
    return (agg.crossJoin(F.broadcast(stats.select("mu")))
            .select(key, "n_ratings",
                    F.array(F.col("_m") - F.col("mu"), F.col("_f5") - F.col("_f1")).alias("features")))
