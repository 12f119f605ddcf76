from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import functions as F

from forkcast.functions.columns import split_hash
from forkcast.model.estimator import HybridRecommender, NdcgLossEvaluator, TopQuantileLossEvaluator
from forkcast.plans.common import page_ratings


def test_cross_validator_over_dampings(spark, sf_dir):
    r = page_ratings(spark, sf_dir).withColumn("fold", F.floor(3 * split_hash(7, "user_key", "biz_key")).cast("int"))
    est = HybridRecommender(factorize=False)
    grid = ParamGridBuilder().addGrid(est.itemDamping, [0.0, 0.5]).addGrid(est.userDamping, [0.0, 1.0]).build()
    cv = CrossValidator(estimator=est, estimatorParamMaps=grid, evaluator=NdcgLossEvaluator(k=10),
                        foldCol="fold", numFolds=3)
    model = cv.fit(r)
    assert len(model.avgMetrics) == 4 and all(0 <= m < 1 for m in model.avgMetrics)
    pred = model.bestModel.transform(r)
    assert "prediction" in pred.columns and pred.count() == r.count()
    assert 0 <= TopQuantileLossEvaluator().evaluate(pred) <= 4


def test_model_save_and_load(spark, sf_dir, out_dir):
    from forkcast.model.estimator import HybridRecommenderModel
    r = page_ratings(spark, sf_dir)
    model = HybridRecommender(rank=3, maxIter=4, userDamping=0.25).fit(r)
    model.save(f"{out_dir}/m")
    back = HybridRecommenderModel.load(f"{out_dir}/m")
    assert back.getOrDefault(back.userDamping) == 0.25
    a = {(x[0], x[1]): x[2] for x in model.transform(r).select("user_key", "biz_key", "prediction").collect()}
    b = {(x[0], x[1]): x[2] for x in back.transform(r).select("user_key", "biz_key", "prediction").collect()}
    assert a == b
