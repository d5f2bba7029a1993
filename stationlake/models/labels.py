"""Prediction of the feed's air quality label from the six measures, used to impute missing labels."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.feature import StringIndexer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.models.fitting import TRAINING_CUTOFF, assemble_features
from stationlake.operators.merge import max_row_per_key
from stationlake.plans import silver
from stationlake.schema import MEASURES
from stationlake.sources import exports
from stationlake.sources.scratch import materialize

# Lower bounds for maxDepth and maxBins, sized for a typical scale of a few labels. Both grow with the label count.
_LEAST_DEPTH, _LEAST_THRESHOLDS = 10, 128
_MLLIB_MAX_DEPTH = 30

# Sentinel for a missing measure. It is below every error code, so a single split isolates it.
_MISSING_SENTINEL = -1e9


def _assemble_measure_features() -> Column:
    return assemble_features(
        [F.coalesce(measure, F.lit(_MISSING_SENTINEL)) for measure in MEASURES]
    )


def _fit_decision_tree(train_df: DataFrame) -> DecisionTreeClassificationModel:
    """Fit a tree with one class per label. Entropy splits the classes evenly, whereas Gini isolates one at a time."""
    indexer = StringIndexer(
        inputCol="calidad_am", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(train_df)
    num_labels = len(indexer.labels)
    label = F.col("label").alias(
        "label",
        metadata={"ml_attr": {"type": "nominal", "num_vals": max(num_labels, 2)}},
    )
    classifier = DecisionTreeClassifier(
        weightCol="count",
        impurity="entropy",
        maxDepth=min(
            max(_LEAST_DEPTH, 3 * (num_labels - 1).bit_length()), _MLLIB_MAX_DEPTH
        ),
        maxBins=max(_LEAST_THRESHOLDS, 8 * num_labels),
        seed=1,
        leafCol="leaf",
    )
    return classifier.fit(
        indexer.transform(train_df).select(_assemble_measure_features(), label, "count")
    )


def predict_labels(
    readings: DataFrame, trained_until: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Return every row at or after ``trained_until``, with a ``predicted`` label based only on its measures.

    The labels are thresholds on the worst pollutant, which suits a decision tree. Duplicate training rows
    are aggregated into one weighted row. Each leaf predicts the most frequent label of all its training rows.
    """
    measurements_df = silver.measurements(readings).selectExpr(
        "id_estacion",
        silver.TIME_COLUMN,
        *MEASURES,
        "estado_calidad_aire AS calidad_am",
    )
    inference_df = measurements_df.filter(F.col(silver.TIME_COLUMN) >= trained_until)
    labelled_df = measurements_df.filter(
        (F.col(silver.TIME_COLUMN) < trained_until) & F.col("calidad_am").isNotNull()
    )
    train_df = materialize(
        labelled_df.groupBy(*MEASURES, "calidad_am").count(), "examples"
    )
    if train_df.isEmpty():
        return inference_df.withColumn("predicted", F.lit(None).cast("string"))

    tree = _fit_decision_tree(train_df)
    leaves_df = tree.transform(train_df.select("*", _assemble_measure_features()))
    votes_df = leaves_df.groupBy("leaf", F.col("calidad_am").alias("predicted")).agg(
        F.sum("count").alias("votes")
    )
    # Safe to broadcast: one row per leaf, so no larger than the tree that every task already holds.
    leaf_labels_df = F.broadcast(max_row_per_key(votes_df, ["leaf"], ["votes"]))
    predictions_df = tree.transform(
        inference_df.select("*", _assemble_measure_features())
    ).join(leaf_labels_df, "leaf", "left")
    return predictions_df.select(*inference_df.columns, "predicted")


def predict_labels_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``predict_labels`` on the export in ``data_dir``."""
    return predict_labels(exports.read_readings(spark, data_dir))
