"""A naive Bayes text classifier on hashed terms, trained and applied with MLlib.

Training is a single counting pass, and the model size is independent of the vocabulary size. All
sums are exact, so training is deterministic regardless of how the input is partitioned.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
)

from gleanery.session import get_shuffle_partitions
from gleanery.sources.folders import Folder
from gleanery.sources.scratch import materialize
from gleanery.sources.stores import publish_snapshot

_NUM_FEATURES = 2**18
# Most terms in short texts are rare, so use strong smoothing to avoid overfitting to them.
_SMOOTHING = 8.0
# Weights are multiples of 1 / _WEIGHT_STEPS. A power of two avoids floating-point error in sums.
_WEIGHT_STEPS = 256


class TrainingResult(NamedTuple):
    """Predictions for all rows, holdout accuracy and the path of the saved model."""

    predictions: DataFrame
    accuracy: DataFrame
    model_path: str


def train_and_predict(
    examples: DataFrame, labels: Sequence, output_path: str
) -> TrainingResult:
    """Train on rows that are not ``held_out``, then predict a label for every row.

    Features come from ``terms`` and labels from ``known``. The model is saved to
    ``<output_path>/model`` and reloaded for prediction. Per-label accuracy is written to
    ``<output_path>/accuracy``.
    """
    df = materialize(examples)
    train_df = df.filter(col("known").isin(*labels) & ~col("held_out"))
    model_path = Folder(df.sparkSession, f"{output_path}/model").next_version().path
    train(train_df, labels).save(model_path)
    predictions = materialize(predict(df, labels, model_path).drop("terms"))
    accuracy = publish_snapshot(
        held_out_accuracy(predictions), f"{output_path}/accuracy", "json"
    )
    return TrainingResult(predictions, accuracy, model_path)


def train(df: DataFrame, labels: Sequence) -> NaiveBayesModel:
    """Fit a model to the ``known`` label column, using balanced class weights."""
    spark = df.sparkSession
    label_index = array_position(lit(list(labels)), col("known")) - 1
    # Add one empty document per label so that labels with no training rows stay in the model.
    placeholders = spark.range(len(labels), numPartitions=1).select("id", lit(None))
    indexed = df.select(label_index.alias("label"), "terms").union(placeholders)
    class_sizes = [
        size for _, size in sorted(indexed.groupBy("label").count().collect())
    ]
    weights = [
        max(class_sizes) * _WEIGHT_STEPS // size / _WEIGHT_STEPS for size in class_sizes
    ]
    weighted = indexed.withColumn("weight", get(lit(weights), col("label").cast("int")))
    # Each task emits a dense vector per label, so coalesce small partitions.
    num_partitions = max(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    features_df = _hash_features(weighted, _NUM_FEATURES).coalesce(num_partitions)
    return NaiveBayes(smoothing=_SMOOTHING, weightCol="weight").fit(features_df)


def predict(df: DataFrame, labels: Sequence, model_path: str) -> DataFrame:
    """Add the saved model's ``predicted`` label and its ``probabilities``, in ``labels`` order."""
    model = NaiveBayesModel.load(model_path)
    return model.transform(_hash_features(df, model.numFeatures)).select(
        *df.columns,
        get(lit(list(labels)), col("prediction").cast("int")).alias("predicted"),
        vector_to_array(col("probability")).alias("probabilities"),
    )


def held_out_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute holdout accuracy per ``known`` label, plus an overall row with a null label."""
    correct_count = count_if(col("predicted") == col("known"))
    return (
        predictions.filter(col("held_out") & col("known").isNotNull())
        .withColumn("label", col("known"))
        .rollup("label")
        .agg(
            count("*").alias("row_count"),
            (correct_count / count("*")).alias("accuracy"),
        )
    )


def _hash_features(df: DataFrame, num_features: int) -> DataFrame:
    filled = df.withColumn("_filled", coalesce("terms", array().cast("array<string>")))
    hashing_tf = HashingTF(
        inputCol="_filled", outputCol="features", numFeatures=num_features, binary=True
    )
    return hashing_tf.transform(filled)
