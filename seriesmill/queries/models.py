"""Prediction and clustering queries using models trained on the store and its log."""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession

from seriesmill.models import error_causes, forecast
from seriesmill.models.chances import Predictions
from seriesmill.models.frequency_class import predict_frequencies
from seriesmill.models.retry_success import predict_retry_success
from seriesmill.models.update_likelihood import predict_updates
from seriesmill.queries.standard import FIRST_DAY, LAST_DAY, RETRY_MODEL_SPLIT
from seriesmill.sources import files
from seriesmill.sources.landing import Landing
from seriesmill.sources.schemas import WORKER_ERRORS
from seriesmill.sources.scratch import new_scratch_path
from seriesmill.sources.store import Store

logger = logging.getLogger(__name__)


def _report_metrics(predictions: Predictions, model_name: str) -> DataFrame:
    """Log the model's holdout metrics, write them to a report file and return the predictions."""
    spark = predictions.rows.sparkSession
    report_path = f"{new_scratch_path(spark, model_name)}/quality.json"
    files.write_text(spark, report_path, json.dumps(predictions.quality))
    logger.info(
        "Quality of the %s model, also in %s: %s",
        model_name,
        report_path,
        predictions.quality,
    )
    return predictions.rows


def learned_frequency_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each series' frequency from its description and dates, using a model trained on other series."""
    store = Store(spark, data_dir)
    return _report_metrics(
        predict_frequencies(store.metadata(), store.values()), "frequency"
    )


def learned_retry_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the success probability of each recent retry, using a model trained on earlier retries."""
    store = Store(spark, data_dir)
    return _report_metrics(
        predict_retry_success(store.log(), store.metadata(), RETRY_MODEL_SPLIT), "retry"
    )


def learned_update_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each series' update probability for each day of the last week."""
    store = Store(spark, data_dir)
    return _report_metrics(
        predict_updates(store.log(), store.metadata(), FIRST_DAY, LAST_DAY), "update"
    )


def next_value_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each series' next value, for use in validating new downloads."""
    return forecast.forecast_next_values(Store(spark, data_dir).values())


def error_message_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each error message with its likely cause and that cause's rank by error count."""
    return error_causes.cluster_error_messages(
        error_causes.get_logged_errors(Store(spark, data_dir).log())
    )


def error_cause_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank likely error causes by descending error count, with the affected series and time range of each."""
    return error_causes.rank_error_causes(
        error_causes.get_logged_errors(Store(spark, data_dir).log())
    )


def worker_error_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each download worker error message with its likely cause, inferred from the workers' attempts."""
    return error_causes.cluster_error_messages(
        error_causes.get_worker_errors(Landing(spark, data_dir).read(WORKER_ERRORS))
    )
