"""Alert classifier trained on operator labels: logistic regression on word unigrams and bigrams.

Features are all unigrams and bigrams of a log line, both raw and with numbers masked. They are hashed into a
fixed-width vector, which bounds the model size regardless of vocabulary and allows scoring without a shuffle.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phrasewatch.functions.text import mask_numbers, split_words
from phrasewatch.operators.messages import extract_log_lines
from phrasewatch.session import materialize, new_scratch_folder

log = logging.getLogger(__name__)

HOLDOUT_MODULUS = 5
ALERT_THRESHOLD = 0.5

NUM_HASHED_FEATURES = 1 << 18

_L2_REG_PARAM = 1e-4
_MAX_ITERATIONS = 30


@dataclass(frozen=True)
class HoldoutMetrics:
    """Classification metrics on the labelled holdout lines. Undefined metrics are None."""

    precision: float | None
    recall: float | None
    f1: float | None


@dataclass(frozen=True)
class AlertModel:
    """Logistic regression on hashed phrases. Falls back to `base_rate` if the training labels lack either class."""

    regression: LogisticRegressionModel | None
    base_rate: float

    def score(self, df: DataFrame) -> DataFrame:
        """Replace the `log` column with `alert_probability`."""
        passthrough_cols = [name for name in df.columns if name != "log"]
        return self._with_probability(_with_phrases(df)).select(
            *passthrough_cols, "alert_probability"
        )

    def phrase_signals(self, lines: DataFrame) -> DataFrame:
        """Return the `alert_probability` of each distinct `phrase` scored on its own, for operators to inspect."""
        phrases = (
            _with_phrases(lines).select(F.explode("phrases").alias("phrase")).distinct()
        )
        single_phrases = phrases.withColumn("phrases", F.array("phrase"))
        return self._with_probability(single_phrases).select(
            "phrase", "alert_probability"
        )

    def _with_probability(self, df: DataFrame) -> DataFrame:
        if self.regression is None:
            return df.withColumn("alert_probability", F.lit(self.base_rate))
        scored = self.regression.transform(_with_features(df))
        return scored.withColumn(
            "alert_probability", vector_to_array(F.col("probability"))[1]
        )


def get_unanimous_labels(labels: DataFrame) -> DataFrame:
    """Return the `known_label` of each message whose non-null labels all agree."""
    return (
        labels.groupBy("message_id")
        .agg(
            F.min("is_alert").alias("known_label"), F.max("is_alert").alias("any_alert")
        )
        .filter(F.col("known_label") == F.col("any_alert"))
        .drop("any_alert")
    )


def train_alert_model(
    messages: DataFrame, labels: DataFrame
) -> tuple[AlertModel, HoldoutMetrics]:
    """Fit on the training split of the labelled lines and evaluate on the holdout split."""
    examples = materialize(
        extract_log_lines(messages.join(get_unanimous_labels(labels), "message_id"))
        .groupBy("log", _is_holdout(), "known_label")
        .agg(F.count("*").cast("double").alias("line_count"))
    )
    model = _fit(examples.filter(~F.col("held_out")))
    metrics = _evaluate(model.score(examples.filter("held_out")))
    log.info("alert classifier on held-out lines: %s", metrics)
    return model, metrics


def classify_lines(
    messages: DataFrame, labels: DataFrame, model: AlertModel
) -> DataFrame:
    """Return each line's `alert_probability`, computed from its text alone, along with its label if it has one."""
    return (
        model.score(extract_log_lines(messages).select("message_id", "log"))
        .join(get_unanimous_labels(labels), "message_id", "left")
        .select(
            "message_id",
            _is_holdout(),
            "known_label",
            "alert_probability",
            _is_predicted_alert().alias("predicted_alert"),
        )
    )


def _is_holdout() -> Column:
    return (F.col("message_id") % HOLDOUT_MODULUS == 0).alias("held_out")


def _is_predicted_alert() -> Column:
    return F.col("alert_probability") >= ALERT_THRESHOLD


def _with_phrases(df: DataFrame) -> DataFrame:
    """Add `phrases`: each line's distinct lowercase unigrams and bigrams, both raw and with numbers masked."""

    def build_ngrams(words_col: str) -> Column:
        bigrams = F.transform(
            words_col,
            lambda word, i: F.concat(word, F.lit(" "), F.get(words_col, i + 1)),
        )
        return F.concat(words_col, F.array_compact(bigrams))

    line = F.lower("log")
    tokenized = df.withColumns(
        {"words": split_words(line), "masked": split_words(mask_numbers(line))}
    )
    return tokenized.withColumn(
        "phrases", F.array_union(build_ngrams("words"), build_ngrams("masked"))
    )


def _with_features(df: DataFrame) -> DataFrame:
    return HashingTF(
        inputCol="phrases", outputCol="features", numFeatures=NUM_HASHED_FEATURES
    ).transform(df)


def _fit(examples: DataFrame) -> AlertModel:
    # Use a deterministic row order so that the holdout lines cannot affect even floating-point rounding.
    ordered = examples.repartition("log").sortWithinPartitions("log", "known_label")
    label = F.col("known_label").cast("double").alias("label")
    examples = materialize(
        _with_features(_with_phrases(ordered)).select("features", label, "line_count")
    )
    positives, total = examples.agg(
        F.sum(F.col("label") * F.col("line_count")), F.sum("line_count")
    ).first()
    base_rate = (positives + 1) / (total + 2) if total else 0.0
    if not total or positives in (0, total):
        return AlertModel(None, base_rate)
    estimator = LogisticRegression(
        weightCol="line_count",
        regParam=_L2_REG_PARAM,
        standardization=False,
        maxIter=_MAX_ITERATIONS,
    )
    # Save and reload to drop the training summary: its session isn't serialisable once an Observation has been used.
    model_dir = new_scratch_folder(examples.sparkSession)
    estimator.fit(examples).save(model_dir)
    return AlertModel(LogisticRegressionModel.load(model_dir), base_rate)


def _evaluate(examples: DataFrame) -> HoldoutMetrics:
    def count_lines(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("line_count")).otherwise(0.0))

    label = F.col("known_label")
    true_pos = count_lines(_is_predicted_alert() & label)
    predicted_pos = count_lines(_is_predicted_alert())
    actual_pos = count_lines(label)
    metrics = [
        F.try_divide(true_pos, predicted_pos),
        F.try_divide(true_pos, actual_pos),
        F.try_divide(2 * true_pos, predicted_pos + actual_pos),
    ]
    return HoldoutMetrics(*examples.agg(*metrics).first())
