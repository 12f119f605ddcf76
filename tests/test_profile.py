import pytest

from forkcast.plans import profile as P
from tests.conftest import assert_matches_sql, rows_of

CASES = [
    (P.matrix_summary, P.MATRIX_SUMMARY_SQL),
    (P.ratings_per_entity, P.RATINGS_PER_ENTITY_SQL),
    (P.count_histogram, P.COUNT_HISTOGRAM_SQL),
    (P.retention_curve, P.RETENTION_CURVE_SQL),
    (P.support_grid_counts, P.SUPPORT_GRID_COUNTS_SQL),
    (P.binned_activity, P.BINNED_ACTIVITY_SQL),
    (P.top_raters, P.TOP_RATERS_SQL),
    (P.mean_rating_by_user, P.MEAN_RATING_BY_USER_SQL),
    (P.describe_columns, P.DESCRIBE_COLUMNS_SQL),
    (P.location_counts, P.LOCATION_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_profile_matches_sql(spark, sf_dir, odd_dir, job, sql):
    for d in (sf_dir, odd_dir):
        assert_matches_sql(job(spark, d), d, sql)


def test_approx_distinct_within_bound(spark, sf_dir):
    from tests.conftest import duck
    got = {r[0]: (r[1], r[2]) for r in rows_of(P.approx_distinct_raters(spark, sf_dir))}
    exact = dict(duck(sf_dir).execute(
        "SELECT business_id, count(DISTINCT user_id) FROM ext_reviews GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for b, (approx, n) in got.items():
        assert abs(approx - exact[b]) <= 0.06 * exact[b] + 1
        assert approx <= n


def test_approx_quantiles_rank_bound(spark, sf_dir):
    from tests.conftest import duck
    con = duck(sf_dir)
    got = rows_of(P.approx_activity_quantiles(spark, sf_dir))
    assert len(got) == 8
    for side, col in (("user", "user_id"), ("item", "business_id")):
        counts = sorted(c for (c,) in con.execute(f"SELECT count(*) FROM ext_reviews GROUP BY {col}").fetchall())
        n = len(counts)
        vals = [v for s, q, v in sorted(got) if s == side]
        assert vals == sorted(vals)
        for s, q, v in got:
            if s != side:
                continue
            import math
            target = math.ceil(q * n)
            ranks = [i + 1 for i, c in enumerate(counts) if c == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1
