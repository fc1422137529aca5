"""Perplexity filtering with a Kneser-Ney model trained on trusted text and per-language quantile thresholds."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesmill.llm.frames import (
    document_key,
    lasting,
    quoted_col,
    text_or_empty,
    with_key,
    workspace,
)
from seriesmill.llm.kneser_ney import (
    NgramModel,
    log_likelihoods,
    temporary_ngram_model,
    train_ngram_model,
)
from seriesmill.operators.keyed import skew_join, union_by_name
from seriesmill.sources.scratch import materialize, materialize_with_metrics

logger = logging.getLogger(__name__)

# Log perplexities are rounded to this many decimals for comparison. The low cardinality keeps exact quantiles cheap.
_DECIMALS = 3
# A sample quartile of n normally distributed values has a variance of about this factor times sigma^2 / n.
_QUANTILE_VARIANCE = 2.0
# Min-hash clusters are bucketed by this many leading hash bits before ranking, so no task sorts a whole language.
_RANGE_BITS = 12
# Trusted texts are selected from this many corpus splits sequentially, so only one split is shuffled at a time.
_PARTS = 3


@dataclass(frozen=True)
class ThresholdConfig:
    """Per-language log perplexity threshold: the ``upper`` quantile plus ``whisker`` times its spread from ``lower``.

    Quantiles come from the language's trusted texts, so low-quality text can't shift them, and the defaults reject
    almost nothing from a clean corpus. The same formula applies at every sample size. Small samples estimate the spread
    poorly, so it is widened towards the pooled spread of all languages' median-centred trusted texts, weighted as
    ``pooled_texts`` observations, and inflated for quantile sampling error. With very few texts, the model may also fit
    the language poorly. The threshold is therefore lowered towards an estimate from the lower-perplexity half of all
    the language's texts. That estimate has full weight with at most one trusted text, halving with each additional one.

    Set ``whisker`` to 0 to reject a fixed fraction instead: everything above the ``upper`` quantile of all texts
    outside the training set. A language with no such texts then has no threshold.
    """

    lower: float = 0.25
    upper: float = 0.75
    whisker: float = 2.0
    pooled_texts: float = 20.0


@dataclass(frozen=True)
class QualityModel:
    """An n-gram model with its training ids (``sample``) and all ``trusted`` ids, each in an ``id`` column."""

    ngrams: NgramModel
    sample: DataFrame
    trusted: DataFrame


def train_quality_model(
    docs: DataFrame,
    trusted: DataFrame,
    sample_size: int | None = None,
    order: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> QualityModel:
    """Train a model on the full text of all ``docs`` whose ids appear in ``trusted``.

    Null ids are never trusted, and trusted ids are deduplicated. Every row with a trusted id is used for training,
    including duplicates. Empty input produces an empty model that treats all words as equally unknown.

    Sampling applies only when ``sample_size`` is set. It selects the ids with the smallest hashes, so the sample is
    independent of partitioning.
    """
    texts = docs.select(
        quoted_col(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    trusted_ids = trusted.select(quoted_col(id_column).alias("id"))
    train_ids = trusted_ids.join(texts, "id", "left_semi").distinct()
    if sample_size is not None:
        train_ids = train_ids.orderBy(F.xxhash64("id"), "id").limit(sample_size)
    with workspace(docs.sparkSession):
        train_ids = lasting(train_ids, "learned-ids")
        splits = [
            split.join(train_ids, "id", "left_semi").select("text")
            for split in _split_by_id_hash(texts, F.col("id"))
        ]
        train_texts = union_by_name(
            *[materialize(split, "learned-texts") for split in splits]
        )
        return QualityModel(
            train_ngram_model(train_texts, order), train_ids, trusted_ids
        )


def classify_quality(
    docs: DataFrame,
    model: QualityModel,
    config: ThresholdConfig = ThresholdConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
) -> DataFrame:
    """Return the id, ``lang``, ``n_words``, ``perplexity``, ``threshold``, ``kept`` and ``anchored`` for each row.

    Quantiles are exact and computed per language over all non-blank trusted rows in ``docs``. To avoid leakage,
    training rows are scored out of fold (two folds) for this step. Texts with the same min-hash, including duplicate
    rows, exact copies and most near duplicates, count once at their maximum perplexity, so a large cluster can't
    dominate the threshold. Null is treated as its own language.

    If a language has no trusted text, ``anchored`` is false and a warning is logged. Its threshold falls back to the
    estimate described in ``ThresholdConfig``, which is valid only if less than half of its texts are low quality.

    Each row is classified by its own perplexity and rejected if it exceeds the threshold, so ties are kept. Null or
    blank text has no perplexity and is also rejected. Text is never truncated, ids may be null, empty input gives
    empty output, and other columns are ignored.
    """
    classified = _classify_documents(
        docs, model, config, id_column, text_column, language_column
    )
    return classified.select(
        F.col("document.id").alias(id_column), *classified.columns[1:]
    )


def drop_low_quality(
    docs: DataFrame,
    model: QualityModel,
    config: ThresholdConfig = ThresholdConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
) -> DataFrame:
    """Filter ``docs`` to the rows that ``classify_quality`` keeps, leaving all columns unchanged."""
    rejected = _classify_documents(
        docs, model, config, id_column, text_column, language_column
    ).filter("NOT kept")
    keyed = with_key(docs, document_key(id_column, text_column, language_column))
    return keyed.join(rejected, "document", "left_anti").select("row.*")


def _classify_documents(
    docs: DataFrame,
    model: QualityModel,
    config: ThresholdConfig,
    id_column: str,
    text_column: str,
    language_column: str,
) -> DataFrame:
    # Wrap the language in a struct to make the join key null-safe.
    group = F.struct(quoted_col(language_column).cast("string").alias("lang")).alias(
        "group"
    )
    texts = docs.select(
        document_key(id_column, text_column, language_column),
        group,
        text_or_empty(text_column).alias("text"),
    )
    scored = _score_texts(texts, model.ngrams)
    with workspace(docs.sparkSession):
        thresholds = lasting(
            _fit_thresholds(texts, scored, model, config), "quality-limits"
        )
    return scored.join(thresholds, "group", "left").select(
        "document",
        "group.lang",
        (F.col("n_tokens") - 1).alias("n_words"),
        F.exp("entropy").alias("perplexity"),
        F.exp("limit").alias("threshold"),
        F.coalesce(F.col("level") <= F.col("limit"), F.col("level").isNotNull()).alias(
            "kept"
        ),
        F.coalesce("anchored", F.lit(False)).alias("anchored"),
    )


def _score_texts(texts: DataFrame, ngrams: NgramModel) -> DataFrame:
    """Return log likelihoods with log perplexity (``entropy``) and its rounded ``level``, both null for blank text."""
    entropy = F.when(
        F.col("n_tokens") > 1, -F.col("log_likelihood") / F.col("n_tokens")
    )
    return log_likelihoods(texts, ngrams).withColumns(
        {"entropy": entropy, "level": F.round(entropy, _DECIMALS)}
    )


def _fit_thresholds(
    texts: DataFrame, scored: DataFrame, model: QualityModel, config: ThresholdConfig
) -> DataFrame:
    non_blank = scored.filter("level IS NOT NULL")
    same_id = F.col("document.id") == F.col("id")
    out_of_sample = non_blank.join(model.sample, same_id, "left_anti")
    if not config.whisker:
        return _threshold_from_quantiles(
            _compute_quantiles(
                _build_histogram(_group_by_min_hash(out_of_sample)), config
            ),
            config,
            0.0,
        ).withColumn("anchored", F.lit(False))
    in_sample = materialize(
        non_blank.join(model.sample, same_id, "left_semi").distinct(), "seen"
    )
    held_out = out_of_sample.join(model.trusted, same_id, "left_semi")
    trusted_histogram = materialize(
        _build_histogram(_anchors(texts, in_sample, held_out, model.ngrams)), "anchors"
    )
    trusted_quantiles = materialize(
        _compute_quantiles(trusted_histogram, config), "trusted-quantiles"
    )
    multi_text_groups = trusted_histogram.join(
        trusted_quantiles.filter("texts > 1"), "group"
    )
    centred = multi_text_groups.selectExpr(
        "true AS group", f"round(level - median, {_DECIMALS + 1}) AS level", "count"
    )
    pooled_spread = (
        _compute_quantiles(centred, config)
        .agg(F.max(F.col("upper") - F.col("lower")))
        .first()[0]
        or 0.0
    )

    corpus_histogram = materialize(
        _build_histogram(_group_by_min_hash(out_of_sample)), "levels"
    )
    estimates = _threshold_from_quantiles(
        _compute_quantiles(_drop_outlier_levels(corpus_histogram, config), config),
        config,
        pooled_spread,
    )
    joined = _threshold_from_quantiles(trusted_quantiles, config, pooled_spread).join(
        estimates.selectExpr("group", "limit AS estimate"), "group", "full"
    )
    shrunk_threshold = F.expr(
        "limit - pow(0.5, texts - 1) * greatest(limit - estimate, 0)"
    )
    threshold = F.round(F.coalesce(shrunk_threshold, "estimate"), _DECIMALS).alias(
        "limit"
    )
    thresholds, (n_unanchored, example_language) = materialize_with_metrics(
        joined.select("group", threshold, F.col("texts").isNotNull().alias("anchored")),
        "limits",
        F.expr("count_if(NOT anchored)"),
        F.expr("max(if(anchored, NULL, group.lang))"),
    )
    if n_unanchored:
        message = "%d language(s), such as %r, have no trusted text; junk stays where it is half of their texts or more"
        logger.warning(message, n_unanchored, example_language)
    return thresholds


def _anchors(
    texts: DataFrame, in_sample: DataFrame, held_out: DataFrame, ngrams: NgramModel
) -> DataFrame:
    """Score each min-hash cluster of trusted texts with a model that was trained on none of its members."""
    held_out_clusters = _group_by_min_hash(held_out).join(
        in_sample.select("min_hash"), "min_hash", "left_anti"
    )
    fold_assignments = materialize(_assign_folds(in_sample), "sides")
    splits = [
        split.join(fold_assignments, "document")
        for split in _split_by_id_hash(texts, F.col("document.id"))
    ]
    texts_with_fold = union_by_name(
        *[materialize(split, "halved-texts") for split in splits]
    )
    folds = [texts_with_fold.filter("side"), texts_with_fold.filter("NOT side")]

    def score_out_of_fold(test_fold: DataFrame, train_fold: DataFrame) -> DataFrame:
        with temporary_ngram_model(
            train_fold, ngrams.order, "text", ngrams.vocabulary, ngrams.codebook
        ) as fold_model:
            return _score_texts(test_fold, fold_model)

    # The first fold's model is released before the second is trained.
    return union_by_name(
        held_out_clusters,
        _group_by_min_hash(
            union_by_name(
                score_out_of_fold(*folds), score_out_of_fold(*reversed(folds))
            )
        ),
    )


def _split_by_id_hash(texts: DataFrame, ids: Column) -> list[DataFrame]:
    return [
        texts.filter(F.pmod(F.xxhash64(ids), F.lit(_PARTS)) == bucket)
        for bucket in range(_PARTS)
    ]


def _assign_folds(in_sample: DataFrame) -> DataFrame:
    """Assign min-hash clusters round-robin to two folds (``side``), stratified by language. Duplicates share a fold."""
    clusters = in_sample.groupBy("min_hash").agg(F.min("group").alias("first"))
    clusters = clusters.withColumn("range", F.shiftright("min_hash", 64 - _RANGE_BITS))
    offset = F.sum("count").over(Window.partitionBy("first").orderBy("range")) - F.col(
        "count"
    )
    range_offsets = (
        clusters.groupBy("first", "range").count().withColumn("earlier", offset)
    )
    rank = F.col("earlier") + F.row_number().over(
        Window.partitionBy("first", "range").orderBy("min_hash")
    )
    fold_assignments = clusters.join(range_offsets, ["first", "range"]).select(
        "min_hash", (rank % 2 == 0).alias("side")
    )
    return skew_join(in_sample, fold_assignments, ["min_hash"], "inner").select(
        "document", "side"
    )


def _group_by_min_hash(scored: DataFrame) -> DataFrame:
    return scored.groupBy("group", "min_hash").agg(F.max("level").alias("level"))


def _build_histogram(clusters: DataFrame) -> DataFrame:
    """Count the clusters at each ``level``. This yields a few thousand rows per language regardless of corpus size."""
    return clusters.groupBy("group", "level").count()


def _compute_quantiles(histogram: DataFrame, config: ThresholdConfig) -> DataFrame:
    quantiles = F.percentile(
        "level", [float(config.lower), 0.5, float(config.upper)], F.col("count")
    )
    named_quantiles = [
        quantiles[i].alias(name) for i, name in enumerate(("lower", "median", "upper"))
    ]
    return histogram.groupBy("group").agg(
        *named_quantiles, F.sum("count").alias("texts")
    )


def _threshold_from_quantiles(
    quantiles: DataFrame, config: ThresholdConfig, pooled_spread: float
) -> DataFrame:
    """Compute each language's threshold, or null if it needs a spread and neither it nor the pool has two texts."""
    spread = F.col("upper") - F.col("lower")
    n_texts = F.col("texts")
    smoothed_spread = F.try_divide(
        (n_texts - 1) * spread + config.pooled_texts * pooled_spread,
        n_texts - 1 + config.pooled_texts,
    )
    threshold = F.col("upper") + config.whisker * F.greatest(
        spread, smoothed_spread
    ) * F.sqrt(1 + _QUANTILE_VARIANCE / n_texts)
    has_threshold = (n_texts > 1) | F.lit(pooled_spread > 0 or not config.whisker)
    return quantiles.select(
        "group", "texts", F.when(has_threshold, threshold).alias("limit")
    )


def _drop_outlier_levels(histogram: DataFrame, config: ThresholdConfig) -> DataFrame:
    """Drop levels above a per-language bound, estimated by mirroring the distribution's lower half about the median."""
    quantiles = F.percentile("level", [0.25, 0.5], F.col("count"))
    bound = quantiles[1] + (1 + 2 * config.whisker) * (quantiles[1] - quantiles[0])
    return histogram.join(
        histogram.groupBy("group").agg(bound.alias("bound")), "group"
    ).filter("level <= bound")
