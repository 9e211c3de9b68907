"""Train, save, apply and evaluate binary classifiers."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from namesieve.runtime import checkpoint
from namesieve.sources.folders import Folder


@dataclass(frozen=True)
class TrainingResult:
    """A saved model's predictions and its evaluation metrics on held-out data."""

    predictions: DataFrame
    quality: dict[str, float | None]


def fit_and_reload(stages: Sequence, train_df: DataFrame, folder: str) -> PipelineModel:
    """Fit a pipeline, save it as ``model`` in a new folder, and return the reloaded model."""
    Pipeline(stages=list(stages)).fit(train_df).save(f"{folder}/model")
    return PipelineModel.load(f"{folder}/model")


def save_training_metrics(
    predictions: DataFrame, metrics: dict, folder: str
) -> TrainingResult:
    """Write the evaluation metrics to ``quality.json``, next to the saved model."""
    Folder(predictions.sparkSession, folder).publish_text(
        "quality.json", json.dumps(metrics)
    )
    return TrainingResult(predictions, metrics)


def train_and_score_classifier(
    df: DataFrame, feature_cols: Sequence[str], label_col: str, folder: str
) -> TrainingResult:
    """Fit a logistic regression on the rows whose ``subset`` is ``train``, and score all rows.

    Metrics are computed on the ``test`` subset. If the training data lacks either class, no model
    is fitted or saved, and every row gets the smoothed positive rate.
    """
    df = checkpoint(df.withColumn("label", col(label_col).cast("double")))
    count_rows = df.groupBy("subset", label_col).count().collect()
    class_counts = {(subset, label): count for subset, label, count in count_rows}
    n_pos = class_counts.get(("train", True), 0)
    n_neg = class_counts.get(("train", False), 0)
    if n_pos and n_neg:
        stages = [
            VectorAssembler(inputCols=list(feature_cols), outputCol="features"),
            LogisticRegression(
                regParam=0.003, maxIter=30, tol=1e-4, probabilityCol="chances"
            ),
        ]
        model = fit_and_reload(stages, df.filter(col("subset") == "train"), folder)
        scored = predict_probability(model, df)
    else:
        scored = df.withColumn("probability", lit((n_pos + 1) / (n_pos + n_neg + 2)))

    test_counts = [class_counts.get(("test", label), 0) for label in (True, False)]
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    auc = (
        evaluator.evaluate(scored.filter(col("subset") == "test"))
        if all(test_counts)
        else None
    )
    return save_training_metrics(
        scored, {"test_rows": sum(test_counts), "area_under_roc": auc}, folder
    )


def predict_probability(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add the positive-class ``probability`` to a DataFrame that has the model's features."""
    probability = vector_to_array(col("chances"))[1]
    return model.transform(df).select(*df.columns, probability.alias("probability"))
