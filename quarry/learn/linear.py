"""MLlib linear and tree models on the regression table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_sparse_linear(train: DataFrame, features: Sequence[str], target: str, model: str,
                      alpha: float = 1.0) -> list[tuple[str, float]]:
    """Lasso (``model='lasso'``) or elastic net (``'elasticnet'``, mixing 0.5) coefficients with intercept.

    MLlib minimises ``1/(2n)·SSE + alpha·(mix·|w|₁ + (1-mix)/2·|w|²)``.
    """
    mix = 1.0 if model == "lasso" else 0.5
    data = VectorAssembler(inputCols=list(features), outputCol="features").transform(train)
    lr = LinearRegression(featuresCol="features", labelCol=target, regParam=alpha, elasticNetParam=mix,
                          standardization=False, maxIter=200)
    m = lr.fit(data)
    return list(zip(features, m.coefficients.toArray().tolist())) + [("intercept", m.intercept)]


def tree_regressor(features: Sequence[str], target: str, family: str = "forest", seed: int = 0) -> Pipeline:
    """Mean imputation of missing features, then a random forest or boosted trees."""
    imputed = [f"{f}__imp" for f in features]
    imp = Imputer(inputCols=list(features), outputCols=imputed, strategy="mean")
    vec = VectorAssembler(inputCols=imputed, outputCol="features")
    if family == "forest":
        est = RandomForestRegressor(featuresCol="features", labelCol=target, numTrees=80, maxDepth=10, seed=seed)
    else:
        est = GBTRegressor(featuresCol="features", labelCol=target, maxIter=60, maxDepth=5, seed=seed)
    return Pipeline(stages=[imp, vec, est])


def weighted_logistic(train: DataFrame, features: Sequence[str], label: str, pos_weight: float = 5.0):
    """Logistic regression with positive rows weighted ``pos_weight``; returns the fitted pipeline."""
    data = train.withColumn("_w", F.when(F.col(label) == 1, F.lit(float(pos_weight))).otherwise(F.lit(1.0)))
    vec = VectorAssembler(inputCols=list(features), outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol=label, weightCol="_w", maxIter=100)
    return Pipeline(stages=[vec, lr]).fit(data)


def positive_probability(scored: DataFrame) -> DataFrame:
    return scored.withColumn("p", vector_to_array("probability")[1])
