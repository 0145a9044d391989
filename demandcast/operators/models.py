"""The models over the supervised frames and their standard settings.

Trees grow level by level, not leaf by leaf, so the leaf budget of the
forecast settings becomes a depth limit, and results agree with a leaf-wise
booster in behaviour, not digit for digit.  Codes are fed as plain numbers,
so trees split them by threshold.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.operators.boosted_regression import BoostedRegressor, BoostingParams, TreeRegressor
from demandcast.operators.count_classes import CountClassifier
from demandcast.operators.history import PAIR_KEYS


# Squared loss, 720 trees, rate 0.05, small trees, 55 bins, 80% rows and
# 23.19% of the features per tree, at least 11 rows per leaf, seed 9.
REGRESSOR = BoostingParams(max_iter=720, step_size=0.05, max_depth=3, max_bins=55,
                           min_instances_per_node=11, subsampling_rate=0.8, feature_subset=0.2319)

# Forest alternative: 20 trees, no boosting.
FOREST_TREES = 20


def _assembler(features: list[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=features, outputCol="features", handleInvalid="error")


def regressor_pipeline(features: list[str], params: BoostingParams | None = None) -> BoostedRegressor:
    return BoostedRegressor(features, params or REGRESSOR)


def _class_stages(features: list[str], training: DataFrame):
    # Class indices are the distinct training labels, so a prediction maps
    # back to a count seen in training.  Fitting the indexer first gathers
    # only those distinct labels.
    indexer = StringIndexer(inputCol="label", outputCol="class_index", stringOrderType="alphabetAsc")
    return indexer.fit(training), _assembler(features)


def forest_pipeline(features: list[str], training: DataFrame, trees: int = FOREST_TREES,
                    seed: int = 9) -> Pipeline:
    """A random forest over the count classes."""
    indexer, assembler = _class_stages(features, training)
    rf = RandomForestClassifier(featuresCol="features", labelCol="class_index",
                                predictionCol="class_prediction", numTrees=trees, seed=seed)
    return Pipeline(stages=[indexer, assembler, rf, _back_to_label(indexer)])


def _back_to_label(indexer) -> IndexToString:
    return IndexToString(inputCol="class_prediction", outputCol="predicted_label",
                         labels=list(indexer.labelsArray[0]))


def fit(pipeline: Pipeline | BoostedRegressor, training: DataFrame) -> PipelineModel | TreeRegressor:
    """Fit on ``training``, whose stages must see no NULL feature."""
    return pipeline.fit(training)


def predict(model: PipelineModel | TreeRegressor | CountClassifier, frame: DataFrame) -> DataFrame:
    """``shop_id, item_id[, label], prediction`` for every row of ``frame``.

    Classifier outputs are mapped back to the count each class stands for.
    """
    scored = model.transform(frame)
    if "predicted_label" in scored.columns:
        scored = scored.withColumn("prediction", F.col("predicted_label").cast("double"))
    keep = PAIR_KEYS + (["label"] if "label" in frame.columns else []) + ["prediction"]
    return scored.select(*keep)
