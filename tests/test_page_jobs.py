import pytest

from forkcast.plans import evaluation as E
from forkcast.plans import models as Mo
from forkcast.plans import ratings as Ra
from forkcast.plans.archive import extract_page_ratings
from tests.conftest import _norm, assert_rows_match, rows_of
from tests.pages_oracle import pages_con

CASES = [
    (Mo.item_user_biases, Mo.ITEM_USER_BIASES_SQL),
    (Mo.item_bias_count, Mo.ITEM_BIAS_COUNT_SQL),
    (Mo.user_bias_count, Mo.USER_BIAS_COUNT_SQL),
    (Mo.predict_bias_only, Mo.PREDICT_BIAS_ONLY_SQL),
    (Mo.predict_hybrid, Mo.PREDICT_HYBRID_SQL),
    (Mo.predict_plain, Mo.PREDICT_PLAIN_SQL),
    (Mo.support_discount, Mo.SUPPORT_DISCOUNT_SQL),
    (Mo.discount_predictions, Mo.DISCOUNT_PREDICTIONS_SQL),
    (Mo.top_items_per_user, Mo.TOP_ITEMS_PER_USER_SQL),
    (Mo.top_items_with_bias, Mo.TOP_ITEMS_WITH_BIAS_SQL),
    (Mo.top_users_per_item, Mo.TOP_USERS_PER_ITEM_SQL),
    (Mo.factor_stats, Mo.FACTOR_STATS_SQL),
    (Mo.factor_extremes, Mo.FACTOR_EXTREMES_SQL),
    (Mo.parameter_summary, Mo.PARAMETER_SUMMARY_SQL),
    (Mo.bias_extremes, Mo.BIAS_EXTREMES_SQL),
    (Mo.factor_projection, Mo.FACTOR_PROJECTION_SQL),
    (E.mae, E.MAE_SQL),
    (E.rank_detail, E.RANK_DETAIL_SQL),
    (E.ndcg_by_user, E.NDCG_BY_USER_SQL),
    (E.ndcg_at_k_by_user, E.NDCG_AT_K_BY_USER_SQL),
    (E.ndcg_loss, E.NDCG_LOSS_SQL),
    (E.top_quantile_loss, E.TOP_QUANTILE_LOSS_SQL),
    (E.prediction_summary, E.PREDICTION_SUMMARY_SQL),
    (E.concordant_pairs, E.CONCORDANT_PAIRS_SQL),
    (Ra.active_user_ratings, Ra.ACTIVE_USER_RATINGS_SQL),
    (Ra.active_item_ratings, Ra.ACTIVE_ITEM_RATINGS_SQL),
    (Ra.support_filter, Ra.SUPPORT_FILTER_SQL),
]


def _check(df, con, sql, tol=1e-6):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    assert names == df.columns, (names, df.columns)
    expected = [tuple(_norm(v) for v in r) for r in res.fetchall()]
    assert_rows_match(rows_of(df), expected, tol)


def test_extraction_matches_page_loop(spark, sf_dir, odd_dir):
    for d in (sf_dir, odd_dir):
        con = pages_con(d)
        _check(extract_page_ratings(spark, d), con, "SELECT * FROM raw_page_ratings")


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_page_job_matches_sql(spark, sf_dir, odd_dir, job, sql):
    for d in (sf_dir, odd_dir):
        _check(job(spark, d), pages_con(d), sql)


def test_support_subsets_partition_counts(spark, sf_dir, out_dir):
    _check(Ra.write_support_subsets(spark, sf_dir, out_dir), pages_con(sf_dir), Ra.WRITE_SUPPORT_SUBSETS_SQL)


def test_top_items_with_bias_rank_on_full_score(spark, sf_dir):
    got = Mo.top_items_per_user(spark, sf_dir, include_bias=True)
    con = pages_con(sf_dir)
    sql = Mo.TOP_ITEMS_PER_USER_SQL.replace("uf.f1 * qf.f1 + uf.f2 * qf.f2 AS score",
                                            "uf.f1 * qf.f1 + uf.f2 * qf.f2 + 1.0 * i.bias AS score") \
        .replace("FROM uf, qf)", "FROM uf, qf JOIN f_ib i USING (biz_key))")
    _check(got, con, sql)


def test_support_subsets_prune_to_support_filter(spark, sf_dir, out_dir):
    from forkcast.operators.ratings import filter_support, with_capped_counts
    from forkcast.plans.common import page_ratings
    from forkcast.sources.tables import write_parquet
    r = page_ratings(spark, sf_dir)
    path = write_parquet(with_capped_counts(r), f"{out_dir}/subsets", partition_by=["user_cap", "item_cap"])
    for a, b in ((0, 0), (1, 9), (3, 10)):
        sub = Ra.read_support_subset(spark, path, a, b)
        assert "PartitionFilters: [" in sub._jdf.queryExecution().explainString(
            spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
        got = sorted(map(tuple, sub.select("user_key", "biz_key", "stars").collect()))
        want = sorted(map(tuple, filter_support(r, a, b).select("user_key", "biz_key", "stars").collect()))
        assert got == want
