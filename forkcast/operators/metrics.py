"""Error and ranking metrics over prediction tables.

Ranking metrics rank only the items a user rated, with linear gain on the
rating. Both orderings and the per-user sums share one shuffle by user.
Pair counting (FCP) works on running counts per rating level instead of a
self join, so its cost grows with rows, not with pairs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def error_summary(pred: DataFrame, rating_col: str = "stars", pred_col: str = "prediction",
                  by: list[str] | None = None) -> DataFrame:
    """n, mae and rmse: one row, or one per value of the ``by`` columns."""
    e = F.col(pred_col) - F.col(rating_col).cast("double")
    return pred.groupBy(*(by or [])).agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(e)).alias("mae"),
                                         F.sqrt(F.avg(e * e)).alias("rmse"))


def prediction_summary(pred: DataFrame, rating_col: str = "stars", pred_col: str = "prediction") -> DataFrame:
    """One row: n, mean and sample deviation of ratings and of predictions."""
    r = F.col(rating_col).cast("double")
    return pred.agg(F.count(F.lit(1)).alias("n"), F.avg(r).alias("rating_mean"),
                    F.stddev_samp(r).alias("rating_sd"), F.avg(pred_col).alias("prediction_mean"),
                    F.stddev_samp(pred_col).alias("prediction_sd"))


def concordant_pairs(pred: DataFrame, user_col: str = "user_key", rating_col: str = "stars",
                     pred_col: str = "prediction", levels=(1, 2, 3, 4, 5), by: list[str] | None = None) -> DataFrame:
    """Concordant and discordant pair counts, summed over users, and fcp.

    A pair of one user's rows with different ratings is concordant when the
    higher-rated row has the strictly higher prediction, discordant otherwise.
    Rows are grouped by (user, prediction) with a count per rating level;
    running counts of strictly lower predictions give the concordant pairs,
    and discordant = pairs with different ratings - concordant. ``by``
    gives one row per value of those columns (for example per fold).
    """
    by = list(by or [])
    r = F.col(rating_col)
    grouped = (pred.groupBy(*by, user_col, pred_col)
               .agg(*[F.count_if(r == lv).alias(f"c{lv}") for lv in levels]))
    w = Window.partitionBy(*by, user_col).orderBy(pred_col).rowsBetween(Window.unboundedPreceding, -1)
    for lv in levels:
        grouped = grouped.withColumn(f"l{lv}", F.coalesce(F.sum(f"c{lv}").over(w), F.lit(0)))
    conc_terms = []
    for i, lv in enumerate(levels):
        lower = [F.col(f"l{x}") for x in levels[:i]]
        if lower:
            conc_terms.append(F.col(f"c{lv}") * reduce(lambda a, b: a + b, lower))
    conc = reduce(lambda a, b: a + b, conc_terms)
    per_user = (grouped.groupBy(*by, user_col)
                .agg(F.sum(conc).alias("conc"),
                     *[F.sum(f"c{lv}").alias(f"n{lv}") for lv in levels]))
    n = reduce(lambda a, b: a + b, [F.col(f"n{lv}") for lv in levels])
    sq = reduce(lambda a, b: a + b, [F.col(f"n{lv}") * F.col(f"n{lv}") for lv in levels])
    per_user = per_user.withColumn("diff_pairs", (n * n - sq) / 2)
    totals = per_user.groupBy(*by).agg(F.sum("conc").cast("bigint").alias("n_concordant"),
                                       (F.sum("diff_pairs") - F.sum("conc")).cast("bigint").alias("n_discordant"))
    total = F.col("n_concordant") + F.col("n_discordant")
    return totals.select(
        *by,
        F.coalesce("n_concordant", F.lit(0).cast("bigint")).alias("n_concordant"),
        F.coalesce("n_discordant", F.lit(0).cast("bigint")).alias("n_discordant"),
        F.when(F.coalesce(total, F.lit(0)) > 0, F.col("n_concordant") / total).alias("fcp"))


def rank_detail(pred: DataFrame, user_col: str = "user_key", item_col: str = "biz_key",
                rating_col: str = "stars", pred_col: str = "prediction") -> DataFrame:
    """Per row: predicted and ideal rank within the user, and both discounted gains.

    Ties end in ascending item key, never in the true rating.
    """
    wp = Window.partitionBy(user_col).orderBy(F.col(pred_col).desc(), F.col(item_col).asc())
    wi = Window.partitionBy(user_col).orderBy(F.col(rating_col).desc(), F.col(item_col).asc())
    gain = F.col(rating_col).cast("double")
    return (pred.withColumn("pred_rank", F.row_number().over(wp))
            .withColumn("ideal_rank", F.row_number().over(wi))
            .withColumn("dcg_term", gain / F.log2(F.lit(1.0) + F.col("pred_rank")))
            .withColumn("ideal_term", gain / F.log2(F.lit(1.0) + F.col("ideal_rank"))))


def ndcg_by_user(detail: DataFrame, user_col: str = "user_key", k: int | None = None) -> DataFrame:
    """Per user dcg, idcg and ndcg; with k, each ordering is cut at k separately."""
    if k is None:
        dcg, idcg = F.sum("dcg_term"), F.sum("ideal_term")
    else:
        dcg = F.sum(F.when(F.col("pred_rank") <= k, F.col("dcg_term")).otherwise(0.0))
        idcg = F.sum(F.when(F.col("ideal_rank") <= k, F.col("ideal_term")).otherwise(0.0))
    return (detail.groupBy(user_col)
            .agg(F.count(F.lit(1)).alias("n_rows"), dcg.alias("dcg"), idcg.alias("idcg"))
            .withColumn("ndcg", F.try_divide(F.col("dcg"), F.col("idcg"))))


def ndcg_loss(pred: DataFrame, k: int | None = 10, user_col: str = "user_key", item_col: str = "biz_key",
              rating_col: str = "stars", pred_col: str = "prediction") -> DataFrame:
    """One row: n_users and 1 - mean per-user NDCG (users weigh equally)."""
    per_user = ndcg_by_user(rank_detail(pred, user_col, item_col, rating_col, pred_col), user_col, k)
    return per_user.agg(F.count(F.lit(1)).alias("n_users"), (F.lit(1.0) - F.avg("ndcg")).alias("loss"))


def top_quantile_loss(pred: DataFrame, q: float = 0.95, top: float = 5.0, user_col: str = "user_key",
                      rating_col: str = "stars", pred_col: str = "prediction") -> DataFrame:
    """top - mean rating of rows at or above their user's q-quantile prediction.

    The threshold is an actual prediction (the discrete quantile) and ties
    with it are kept; rows are pooled over users.
    """
    thresholds = (pred.groupBy(user_col)
                  .agg(F.expr(f"percentile_disc({float(q)}) WITHIN GROUP (ORDER BY {pred_col})")
                       .alias("_thr")))
    sel = pred.join(thresholds, user_col).where(F.col(pred_col) >= F.col("_thr"))
    return (sel.agg(F.count(F.lit(1)).alias("n_selected"),
                    F.avg(F.col(rating_col).cast("double")).alias("mean_selected"))
            .withColumn("loss", F.lit(float(top)) - F.col("mean_selected")))
