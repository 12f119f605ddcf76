"""Spark ML wrappers: the hybrid model as an Estimator and ranking losses as
Evaluators, so Pipeline, ParamGridBuilder and CrossValidator work with it.
"""

from __future__ import annotations

import json

from pyspark.ml import Estimator, Model
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import SparkSession

from forkcast.model.hybrid import HybridModel, HybridParams, fit_hybrid
from forkcast.operators import metrics as M


class _HybridParams(Params):
    bias = Param(Params._dummy(), "bias", "'stderr', 'count' or 'none'", TypeConverters.toString)
    itemDamping = Param(Params._dummy(), "itemDamping", "item bias damping", TypeConverters.toFloat)
    userDamping = Param(Params._dummy(), "userDamping", "user bias damping", TypeConverters.toFloat)
    factorize = Param(Params._dummy(), "factorize", "fit ALS factors of the residuals", TypeConverters.toBoolean)
    rank = Param(Params._dummy(), "rank", "factor rank", TypeConverters.toInt)
    maxIter = Param(Params._dummy(), "maxIter", "ALS iterations", TypeConverters.toInt)
    regParam = Param(Params._dummy(), "regParam", "ALS regularization", TypeConverters.toFloat)
    nonnegative = Param(Params._dummy(), "nonnegative", "non-negative factors", TypeConverters.toBoolean)
    implicitPrefs = Param(Params._dummy(), "implicitPrefs", "implicit feedback", TypeConverters.toBoolean)
    alpha = Param(Params._dummy(), "alpha", "implicit confidence scale", TypeConverters.toFloat)
    numBlocks = Param(Params._dummy(), "numBlocks", "ALS blocks per side (0: by the number of ratings)",
                      TypeConverters.toInt)
    checkpointInterval = Param(Params._dummy(), "checkpointInterval", "ALS iterations between checkpoints",
                               TypeConverters.toInt)
    storageLevel = Param(Params._dummy(), "storageLevel", "storage level of ALS blocks and factors",
                         TypeConverters.toString)
    seed = Param(Params._dummy(), "seed", "random seed", TypeConverters.toInt)
    userCol = Param(Params._dummy(), "userCol", "user key column", TypeConverters.toString)
    itemCol = Param(Params._dummy(), "itemCol", "item key column", TypeConverters.toString)
    ratingCol = Param(Params._dummy(), "ratingCol", "rating column", TypeConverters.toString)
    unknown = Param(Params._dummy(), "unknown", "'drop' or 'zero' for unseen keys", TypeConverters.toString)

    def __init__(self):
        super().__init__()
        d = HybridParams()
        self._setDefault(bias=d.bias, itemDamping=d.item_damping, userDamping=d.user_damping,
                         factorize=d.factorize, rank=d.rank, maxIter=d.max_iter, regParam=d.reg_param,
                         nonnegative=d.nonnegative, implicitPrefs=d.implicit, alpha=d.alpha, seed=d.seed,
                         numBlocks=0, checkpointInterval=d.checkpoint_interval, storageLevel=d.storage_level,
                         userCol=d.user_col, itemCol=d.item_col, ratingCol=d.rating_col, unknown="drop")

    def hybrid_params(self) -> HybridParams:
        g = self.getOrDefault
        return HybridParams(bias=g(self.bias), item_damping=g(self.itemDamping), user_damping=g(self.userDamping),
                            factorize=g(self.factorize), rank=g(self.rank), max_iter=g(self.maxIter),
                            reg_param=g(self.regParam), nonnegative=g(self.nonnegative),
                            implicit=g(self.implicitPrefs), alpha=g(self.alpha), seed=g(self.seed),
                            num_blocks=g(self.numBlocks) or None, checkpoint_interval=g(self.checkpointInterval),
                            storage_level=g(self.storageLevel),
                            user_col=g(self.userCol), item_col=g(self.itemCol), rating_col=g(self.ratingCol))


class HybridRecommender(Estimator, _HybridParams):
    """Estimator for mean + biases + ALS factors of the residuals."""

    def __init__(self, **kwargs):
        super().__init__()
        self._set(**kwargs)

    def _fit(self, dataset):
        model = HybridRecommenderModel(fit_hybrid(dataset, self.hybrid_params()))
        return self._copyValues(model)


class _ModelWriter(MLWriter):
    def __init__(self, instance: "HybridRecommenderModel"):
        super().__init__()
        self.instance = instance

    def saveImpl(self, path: str) -> None:
        inst = self.instance
        inst.tables.save(f"{path}/tables")
        params = {p.name: inst.getOrDefault(p) for p in inst.params if inst.isDefined(p)}
        spark = SparkSession.getActiveSession()
        spark.createDataFrame([(json.dumps(params),)], "params string").write.parquet(f"{path}/ml_params")


class _ModelReader(MLReader):
    def load(self, path: str) -> "HybridRecommenderModel":
        spark = SparkSession.getActiveSession()
        model = HybridRecommenderModel(HybridModel.load(spark, f"{path}/tables"))
        params = json.loads(spark.read.parquet(f"{path}/ml_params").first()["params"])
        model._set(**params)
        return model


class HybridRecommenderModel(Model, _HybridParams, MLWritable, MLReadable):
    """Adds ``prediction`` = mu + b_i + b_u + p . q to rating pairs.

    ``model.save(path)`` stores its tables and parameters;
    ``HybridRecommenderModel.load(path)`` restores a model that predicts
    exactly as the saved one.
    """

    def __init__(self, tables: HybridModel | None = None):
        super().__init__()
        self.tables = tables

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader()

    def _transform(self, dataset):
        return self.tables.predict(dataset, self.getOrDefault(self.unknown))

    def copy(self, extra=None):
        that = super().copy(extra)
        that.tables = self.tables
        return that


class NdcgLossEvaluator(Evaluator):
    """1 - mean per-user NDCG over the items each user rated (linear gain);
    k=None ranks whole lists. Lower is better."""

    def __init__(self, k: int | None = 10, userCol: str = "user_key", itemCol: str = "biz_key",
                 ratingCol: str = "stars", predictionCol: str = "prediction"):
        super().__init__()
        self.k, self.cols = k, (userCol, itemCol, ratingCol, predictionCol)

    def _evaluate(self, dataset):
        u, i, r, p = self.cols
        return M.ndcg_loss(dataset, self.k, u, i, r, p).first()["loss"]

    def isLargerBetter(self):
        return False


class TopQuantileLossEvaluator(Evaluator):
    """top - mean rating of rows at or above the user's q-quantile prediction."""

    def __init__(self, q: float = 0.95, top: float = 5.0, userCol: str = "user_key", ratingCol: str = "stars",
                 predictionCol: str = "prediction"):
        super().__init__()
        self.q, self.top, self.cols = q, top, (userCol, ratingCol, predictionCol)

    def _evaluate(self, dataset):
        u, r, p = self.cols
        return M.top_quantile_loss(dataset, self.q, self.top, u, r, p).first()["loss"]

    def isLargerBetter(self):
        return False
