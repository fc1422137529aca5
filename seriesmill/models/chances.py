"""Train a binary classifier on categorical features and evaluate its predicted probabilities on held-out data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesmill.sources.scratch import materialize, new_scratch_path

# Number of feature hashing buckets, which bounds the model size regardless of input cardinality.
_FEATURES = 1 << 12
# Round probabilities for reproducibility: floating-point sums depend on task completion order.
_DECIMALS = 6

# The columns of a feature cross. Each combination of their values gets a weight.
FeatureGroup = tuple[str, ...]


@dataclass(frozen=True)
class Predictions:
    """A model's predictions on held-out examples, with their evaluation metrics."""

    rows: DataFrame
    quality: dict[str, float | int | None]


def build_feature_terms(feature_groups: Sequence[FeatureGroup]) -> Column:
    """Build an array with one term per feature group by concatenating its column names and values."""
    concat_args = [
        ", ".join(f"'{name}', coalesce(string({name}), '?')" for name in group)
        for group in feature_groups
    ]
    return F.array(*[F.expr(f"concat_ws('|', {args})") for args in concat_args])


def with_features(df: DataFrame, terms: Column) -> DataFrame:
    """Add a ``features`` vector of hashed term frequencies computed from the ``terms`` array."""
    hashing_tf = HashingTF(
        inputCol="texts", outputCol="features", numFeatures=_FEATURES
    )
    return hashing_tf.transform(df.withColumn("texts", terms))


def predict_probabilities(
    train_df: DataFrame,
    test_df: DataFrame,
    label_col: str,
    feature_groups: Sequence[FeatureGroup],
) -> Predictions:
    """Fit a logistic regression on the boolean ``label_col`` and replace ``test_df``'s features with ``probability``.

    Training rows are pre-aggregated into weighted feature combinations, so iterations don't scan the full log.
    If the training data has fewer than two classes, every row gets the Laplace-smoothed positive rate.
    """
    label = F.col(label_col).cast("double")
    terms = build_feature_terms(feature_groups)
    feature_cols = sorted({name for group in feature_groups for name in group})
    counts_df = train_df.groupBy(*feature_cols, label.alias("label")).count()
    weighted_df = materialize(
        counts_df.sortWithinPartitions(*feature_cols, "label"), "training"
    )
    label_counts = dict(weighted_df.groupBy("label").sum("count").collect())
    num_examples = sum(label_counts.values())
    if len(label_counts) < 2:
        scored_df = test_df.withColumn(
            "chance", F.lit((label_counts.get(1.0, 0) + 1) / (num_examples + 2))
        )
    else:
        # The L2 penalty is equivalent to a standard normal prior on each weight, so it weakens with more examples.
        estimator = LogisticRegression(
            weightCol="count",
            regParam=1 / num_examples,
            standardization=False,
            maxIter=20,
        )
        # Save and reload: a newly fitted model references the session, which isn't serializable after observing a metric.
        model_path = new_scratch_path(train_df.sparkSession, "model")
        estimator.fit(with_features(weighted_df, terms)).save(model_path)
        model = LogisticRegressionModel.load(model_path)
        scored_df = model.transform(with_features(test_df, terms)).withColumn(
            "chance", vector_to_array("probability")[1]
        )
    passthrough_cols = [name for name in test_df.columns if name not in feature_cols]
    predictions_df = materialize(
        scored_df.select(
            *passthrough_cols, F.round("chance", _DECIMALS).alias("probability")
        ),
        "predictions",
    )
    return Predictions(
        predictions_df,
        {
            "training_examples": num_examples,
            **_evaluate_predictions(predictions_df, label),
        },
    )


def _evaluate_predictions(
    predictions_df: DataFrame, label: Column
) -> dict[str, float | int | None]:
    eval_df = predictions_df.select(label.alias("label"), "probability")
    metrics = eval_df.agg(
        F.count("*").alias("examples"),
        F.count_if(F.col("label") == 1).alias("positives"),
        F.avg((F.col("probability") - F.col("label")) ** 2).alias("brier_score"),
    ).first()
    has_both_classes = 0 < metrics.positives < metrics.examples
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability", numBins=0)
    return {
        **metrics.asDict(),
        "area_under_roc": evaluator.evaluate(eval_df) if has_both_classes else None,
    }
