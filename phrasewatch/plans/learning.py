"""Plans that train and apply machine learning models on the source tables."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from phrasewatch.models.alerts import classify_lines, train_alert_model
from phrasewatch.models.anomalies import rank_anomalous_minutes
from phrasewatch.models.forecast import forecast_rates
from phrasewatch.models.regimes import cluster_minutes
from phrasewatch.models.templates import assign_templates
from phrasewatch.plans import inputs
from phrasewatch.sources.tables import read_table

FORECAST_START = datetime(2025, 3, 10, 23, 30, tzinfo=UTC)


def learn_line_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every line with its learned log template.

    A template is the full line with `<*>` wherever similar lines differ. A few hundred templates typically cover a log.
    """
    return assign_templates(inputs.lines(spark, data_dir))


def alert_line_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each line is actionable. Precision, recall and F1 on the holdout set are logged.

    Operators label only a few lines, and the log level is a weak predictor. 20% of the messages are held out from
    training.
    """
    messages = inputs.messages(spark, data_dir)
    labels = read_table(spark, data_dir, "alert_labels")
    model, _ = train_alert_model(messages, labels)
    return classify_lines(messages, labels, model)


def pattern_rate_forecast(
    spark: SparkSession, data_dir: str, start: datetime = FORECAST_START
) -> DataFrame:
    """Forecast each pattern's matches per minute from `start` onward, using a model trained on earlier minutes.

    Charts plot the forecast next to the actual count. The model is a ridge regression on the previous three minutes.
    """
    return forecast_rates(read_table(spark, data_dir, "pattern_rollups"), start)


def minute_regime_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each minute to an operating regime.

    Minutes are clustered into four regimes by pattern distribution. `centre_distance`, the distance to the centroid,
    indicates how typical a minute is of its cluster.
    """
    return cluster_minutes(read_table(spark, data_dir, "pattern_rollups"))


def unusual_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the minutes with an anomalous pattern distribution, with one row per contributing pattern.

    Detection needs no labels or manual thresholds, and catches both drops and spikes in a pattern's count.
    """
    return rank_anomalous_minutes(read_table(spark, data_dir, "pattern_rollups"))
