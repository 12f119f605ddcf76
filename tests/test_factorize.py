"""Properties of the factorization jobs: ALS has no exact oracle."""

from pyspark.sql import functions as F

from forkcast.model.hybrid import HybridModel, HybridParams, fit_hybrid
from forkcast.operators import metrics as M
from forkcast.plans import factorize as Fz
from forkcast.plans.common import page_ratings


def _rmse(pred):
    return M.error_summary(pred).first()["rmse"]


def planted(spark, n_users=120, n_items=40):
    """Made-up ratings with an item effect and a two-group taste match."""
    rows = []
    for u in range(n_users):
        for i in range(n_items):
            if (u * 7 + i * 3) % 4 == 0:
                taste = 1 if (u % 2) == (i % 2) else -1
                r = max(1, min(5, 2 + i % 3 + taste))
                rows.append((f"u{u}", f"b{i}", r))
    return spark.createDataFrame(rows, "user_key string, biz_key string, stars int")


def test_als_beats_bias_only_on_planted_data(spark):
    r = planted(spark)
    from forkcast.operators.predict import split_ratings
    train, test = split_ratings(r, 0.75, 42)
    base = fit_hybrid(train, HybridParams(bias="stderr", factorize=False))
    hyb = fit_hybrid(train, HybridParams(bias="stderr", rank=4, reg_param=0.05, max_iter=15, seed=42))
    assert _rmse(hyb.predict(test)) < _rmse(base.predict(test))


def test_publish_reload_predicts_the_same(spark, sf_dir, out_dir):
    r = page_ratings(spark, sf_dir)
    model = fit_hybrid(r, HybridParams(rank=3, max_iter=5, seed=42))
    path, loaded = Fz.publish(model, spark, "m", out_dir)
    a = {(x[0], x[1]): x[2] for x in model.predict(r).select("user_key", "biz_key", "prediction").collect()}
    b = {(x[0], x[1]): x[2] for x in loaded.predict(r).select("user_key", "biz_key", "prediction").collect()}
    assert a == b
    assert HybridModel.load(spark, path).params.rank == 3


def test_fit_publish_model_laws(spark, sf_dir, out_dir):
    out = Fz.fit_publish_model(spark, sf_dir, out_dir)
    assert out.columns == ["side", "key", "bias", "n_ratings", "features"]
    rows = out.collect()
    assert rows and all(len(x["features"]) == 158 for x in rows)
    # Training RMSE with factors is below that of the biases alone.
    from forkcast.operators.ratings import filter_support
    r = filter_support(page_ratings(spark, sf_dir), 1, 9)
    hyb = fit_hybrid(r, Fz.PUBLISH_PARAMS)
    base = fit_hybrid(r, HybridParams(bias="stderr", factorize=False))
    assert _rmse(hyb.predict(r)) < _rmse(base.predict(r))


def test_plain_nonnegative_implicit(spark, sf_dir):
    plain = Fz.fit_plain_als(spark, sf_dir)
    assert all(len(x["features"]) == 10 for x in plain.collect())
    again = Fz.fit_plain_als(spark, sf_dir)
    def key(rows):
        return sorted((x["side"], x["key"], tuple(x["features"])) for x in rows)

    assert key(plain.collect()) == key(again.collect())
    nonneg = Fz.fit_nonnegative_als(spark, sf_dir)
    assert all(v >= 0 for x in nonneg.collect() for v in x["features"])
    imp = Fz.fit_implicit_als(spark, sf_dir)
    u = imp.where("side = 'user'").select(F.col("key").alias("user_key"), F.col("features").alias("p"))
    i = imp.where("side = 'item'").select(F.col("key").alias("biz_key"), F.col("features").alias("q"))
    from forkcast.functions.columns import dot
    r = page_ratings(spark, sf_dir)
    observed = r.join(u, "user_key").join(i, "biz_key").agg(F.avg(dot("p", "q"))).first()[0]
    everything = u.crossJoin(i).agg(F.avg(dot("p", "q"))).first()[0]
    assert observed > everything


def test_evaluate_holdout_reports_both_parts(spark, sf_dir):
    rows = {x["part"]: x for x in Fz.evaluate_holdout(spark, sf_dir).collect()}
    assert set(rows) == {"train", "test"}
    for part in ("train", "test"):
        assert 0 <= rows[part]["ndcg10_loss"] < 1 and rows[part]["rmse"] > 0


def test_sweep_draws_first_vectors_once(spark, monkeypatch):
    from pyspark.ml.recommendation import ALS
    from forkcast.model.hybrid import fit_sweep
    fits, fit = [], ALS.fit
    monkeypatch.setattr(ALS, "fit", lambda self, data: fits.append(self) or fit(self, data))
    r = planted(spark, 30, 12)
    points = [HybridParams(rank=3, reg_param=reg, max_iter=2, seed=42) for reg in (0.01, 1.0)]
    swept = [_rmse(m.predict(r)) for m in fit_sweep(r, points)]
    assert len(fits) == 1
    alone = [_rmse(fit_hybrid(r, p).predict(r)) for p in points]
    assert all(abs(a - b) < 1e-5 for a, b in zip(swept, alone, strict=True)) and swept[0] < swept[1]
