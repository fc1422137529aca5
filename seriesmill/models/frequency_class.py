"""Predict a series' frequency from its metadata and observation dates instead of defaulting to Monthly."""

from __future__ import annotations

from functools import partial

from pyspark.ml.classification import NaiveBayes
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmill.functions.frequency import (
    ALL_CLASSES,
    classify_step_days,
    frequency_class,
)
from seriesmill.models.chances import Predictions, build_feature_terms, with_features
from seriesmill.operators.keyed import union_by_name
from seriesmill.operators.quality import compute_median_intervals
from seriesmill.session import run_concurrently
from seriesmill.sources.scratch import materialize

FOLDS = 5

# Naive Bayes treats each title word as independent evidence, so upweight the single date interval feature.
_SPACING_WEIGHT = 12


def predict_frequencies(metadata_df: DataFrame, values_df: DataFrame) -> Predictions:
    """Return each series with its stored frequency class (``label``) and its ``predicted`` class.

    Uses k-fold cross-validation: series are assigned to folds by id hash, and each fold is scored by a naive Bayes
    model trained on the others. This prevents label leakage, so the reported accuracy is out-of-fold.
    """
    interval_term = F.concat(F.lit("spacing|"), classify_step_days(F.col("step_days")))
    feature_terms = F.concat(
        F.array_repeat(
            interval_term,
            F.when(F.col("step_days").isNull(), 0).otherwise(_SPACING_WEIGHT),
        ),
        F.array_distinct(
            F.regexp_extract_all(F.coalesce("title", F.lit("")), F.lit(r"\p{L}+"), 0)
        ),
        build_feature_terms([("units",), ("seasonal_adjustment",), ("data_source",)]),
    )
    series = metadata_df.join(
        compute_median_intervals(values_df), "series_id", "left"
    ).select(
        "series_id",
        frequency_class(F.col("frequency"), ALL_CLASSES, default=None).alias("label"),
        F.pmod(F.xxhash64("series_id"), FOLDS).alias("fold"),
        feature_terms.alias("traits"),
    )
    series = materialize(series, "frequency-traits")
    labels_by_fold = (
        series.filter("label IS NOT NULL").select("fold", "label").distinct().collect()
    )
    fold_tasks = [
        partial(
            _predict_fold,
            series,
            fold,
            sorted(
                {label for label_fold, label in labels_by_fold if label_fold != fold}
            ),
        )
        for fold in range(FOLDS)
    ]
    predictions_df = materialize(
        union_by_name(*run_concurrently(series.sparkSession, *fold_tasks)),
        "predictions",
    )
    metrics_df = predictions_df.agg(
        F.count("label").alias("examples"),
        F.expr("avg(int(predicted = label)) AS accuracy"),
    )
    return Predictions(predictions_df, metrics_df.first().asDict())


def _predict_fold(series: DataFrame, fold: int, labels: list[str]) -> DataFrame:
    """Score one held-out fold. ``labels`` lists the classes in the training folds; if empty, predictions are null."""
    features_df = with_features(series, F.col("traits"))
    test_df = features_df.filter(F.col("fold") == fold)
    if not labels:
        return test_df.select(
            "series_id", "label", F.lit(None).cast("string").alias("predicted")
        )
    train_df = features_df.filter((F.col("fold") != fold) & F.col("label").isNotNull())
    label_index = F.array_position(F.lit(labels), F.col("label")) - 1
    model = NaiveBayes(labelCol="class_no").fit(
        train_df.withColumn("class_no", label_index)
    )
    predicted_label = F.get(F.lit(labels), F.col("prediction").cast("int"))
    return model.transform(test_df).select(
        "series_id", "label", predicted_label.alias("predicted")
    )
