import math
import os

import pytest

from forkcast.plans import factorize as Fz
from forkcast.plans import models as Mo


def test_draws_are_reproducible_and_in_range():
    a, b = Fz.draw_points(50, seed=3), Fz.draw_points(50, seed=3)
    assert a == b and a != Fz.draw_points(50, seed=4)
    for p in a:
        assert 1 <= p["rank"] <= 250 and isinstance(p["rank"], int)
        assert 1e-3 <= p["reg_param"] <= 5.0
        assert 1e-3 <= p["item_damping"] <= 10.0 and 1e-3 <= p["user_damping"] <= 10.0


def test_random_search_rows(spark, sf_dir):
    rows = Fz.random_search(spark, sf_dir, n=2).collect()
    assert [r["trial_no"] for r in rows] == [0, 1]
    assert all(r["loss"] is None or 0 <= r["loss"] < 1 for r in rows)


def test_naive_noise_laws(spark, data_root_dir):
    from pyspark.sql import functions as F
    d = os.path.join(data_root_dir, "sf0.1")
    pred = Mo.predict_naive(spark, d)
    from forkcast.plans.common import page_ratings
    from forkcast.operators.bias import rating_stats
    from forkcast.operators.predict import split_ratings
    train, _ = split_ratings(page_ratings(spark, d), 0.75, 42)
    st = rating_stats(train).first()
    z = pred.select(((F.col("prediction") - F.lit(st["mu"])) / F.lit(st["sd"])).alias("z"))
    agg = z.agg(F.count("z").alias("n"), F.avg("z").alias("m"), F.stddev_samp("z").alias("s")).first()
    assert agg["n"] >= 1000
    assert abs(agg["m"]) <= 4 / math.sqrt(agg["n"])
    assert abs(agg["s"] - 1) <= 0.05
    again = Mo.predict_naive(spark, d).repartition(7)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, pred.collect()))


@pytest.mark.parametrize("job", [Fz.validation_curve_rank])
def test_validation_curve_shape(spark, sf_dir, job):
    rows = job(spark, sf_dir, ranks=(1, 5)).collect()
    assert [r["rank"] for r in rows] == [1, 5]
    assert sum(r["is_best"] for r in rows) == 1
    assert len({r["base_test"] for r in rows}) == 1
