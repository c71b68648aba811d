"""Quality classifier using regularised quadratic discriminant analysis over document statistics.

Each class is modelled as a Gaussian over the transformed statistics. Its covariance is shrunk towards the pooled
covariance and then towards a spherical one, following Friedman, "Regularized Discriminant Analysis" (1989). Fitting is
a single aggregation over all labelled rows that collects two means and two covariances. Scoring needs no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phrasewatch.llm.blocks import map_blocks, to_utf8_bytes
from phrasewatch.llm.text_statistics import TextCounts, count_text

FEATURE_COUNT = 10

# Smooth the ratios for short texts by padding with neutral words; otherwise "Yes" would be one-third capitals.
_PADDING_WORDS = 10
_PADDING_CHARS = 5 * _PADDING_WORDS
_MIN_VARIANCE = 1e-6


def quality_features(text: Column) -> Column:
    """Return an array of transformed statistics computed over each full text. A null text is treated as empty."""

    def extract_features(texts: pa.Array) -> pa.Array:
        counts = np.array([count_text(text) for text in texts.to_pylist()], np.float64)
        features = _transform_counts(TextCounts(*counts.T))
        return pa.FixedSizeListArray.from_arrays(features.ravel(), FEATURE_COUNT).cast(
            pa.list_(pa.float64())
        )

    return map_blocks(to_utf8_bytes(text), extract_features, "array<double>")


def _transform_counts(counts: TextCounts) -> np.ndarray:
    """Apply a log transform to sizes and an arcsine square root transform to ratios, to make them more Gaussian."""
    words = counts.n_words + _PADDING_WORDS
    chars = counts.word_chars + _PADDING_CHARS
    sizes = [words, chars / words]
    ratios = [
        counts.n_symbols / chars,
        counts.n_exclamations / chars,
        counts.n_capitals / chars,
        counts.n_digits / chars,
        counts.n_dup_lines / (counts.n_lines + 1),
        (counts.n_words - counts.n_distinct_words) / words,
        counts.n_stutters / words,
        counts.n_repeat_words / words,
    ]
    return np.column_stack([*np.log(sizes), *np.arcsin(np.sqrt(ratios))])


@dataclass(frozen=True)
class ClassGaussian:
    """A class-conditional Gaussian, with the Cholesky terms needed for scoring precomputed."""

    mean: np.ndarray
    inverse_factor: np.ndarray
    half_log_determinant: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray) -> ClassGaussian:
        """Create a Gaussian from a mean and a positive definite covariance matrix."""
        cholesky_factor = np.linalg.cholesky(covariance)
        return cls(
            mean,
            np.linalg.inv(cholesky_factor),
            float(np.log(np.diag(cholesky_factor)).sum()),
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log density of each row, up to a constant shared by all classes."""
        squared_mahalanobis = np.square(
            (features - self.mean) @ self.inverse_factor.T
        ).sum(axis=1)
        return -squared_mahalanobis / 2 - self.half_log_determinant


@dataclass(frozen=True)
class QualityModel:
    """The Gaussians of the junk and good classes, and the prior log odds that a document is good."""

    junk: ClassGaussian
    good: ClassGaussian
    prior_log_odds: float

    def score(self, features: Column) -> Column:
        """Return the probability, from 0 to 1, that a text is good given its `quality_features`."""

        def compute_posterior(batch: pa.Array) -> pa.Array:
            matrix = batch.flatten().to_numpy().reshape(-1, FEATURE_COUNT)
            log_odds = (
                self.prior_log_odds
                + self.good.log_density(matrix)
                - self.junk.log_density(matrix)
            )
            return pa.array(np.exp(-np.logaddexp(0, -log_odds)))

        return map_blocks(features, compute_posterior, "double")


def fit_quality_model(
    examples: DataFrame, *, pooling: float = 0.3, sphering: float = 0.05
) -> QualityModel:
    """Fit the model on all rows of `features` (see `quality_features`) and `label` (1 for good, 0 for junk).

    `pooling` is the shrinkage of each class covariance towards the pooled covariance. `sphering` is the subsequent
    shrinkage towards a spherical covariance with the same total variance, measured in units of each feature's pooled
    standard deviation.

    Rows with a null or any other label are ignored, and duplicate rows are all counted. If either class has no
    examples, every text scores (good examples + 1) / (examples + 2), which is 0.5 for empty input.
    """
    if not (0 <= pooling <= 1 and 0 <= sphering <= 1):
        raise ValueError("pooling and sphering must lie between 0 and 1")
    counts, means, covariances = _compute_class_moments(examples)
    prior_log_odds = float(np.log((counts[1] + 1) / (counts[0] + 1)))
    if not counts.all():
        standard_normal = ClassGaussian.of(
            np.zeros(FEATURE_COUNT), np.eye(FEATURE_COUNT)
        )
        return QualityModel(standard_normal, standard_normal, prior_log_odds)

    covariances = covariances + _MIN_VARIANCE * np.eye(FEATURE_COUNT)
    pooled_cov = np.average(covariances, axis=0, weights=counts)
    pooled_var = np.diag(pooled_cov)

    def regularize(covariance: np.ndarray) -> np.ndarray:
        blended = (1 - pooling) * covariance + pooling * pooled_cov
        return (1 - sphering) * blended + sphering * np.mean(
            np.diag(blended) / pooled_var
        ) * np.diag(pooled_var)

    junk, good = (
        ClassGaussian.of(mean, regularize(covariance))
        for mean, covariance in zip(means, covariances)
    )
    return QualityModel(junk, good, prior_log_odds)


def filter_by_score(
    docs: DataFrame, model: QualityModel, *, min_score: float = 0.5
) -> DataFrame:
    """Return the rows whose full `text` scores at least `min_score`, keeping all columns.

    The score depends only on the text, so identical texts are kept or dropped together. A null text is scored as empty.
    """
    return docs.filter(model.score(quality_features(F.col("text"))) >= min_score)


def _compute_class_moments(
    examples: DataFrame,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the count, mean and covariance of each class, indexed by label (0 for junk, 1 for good)."""
    features = [F.col("features")[index] for index in range(FEATURE_COUNT)]
    rows, columns = np.triu_indices(FEATURE_COUNT)
    class_stats = (
        examples.filter(F.col("label").isin(0, 1))
        .groupBy(F.col("label").cast("int"))
        .agg(
            F.count("*"),
            F.array(*map(F.avg, features)),
            F.array(
                *(
                    F.covar_pop(features[row], features[column])
                    for row, column in zip(rows, columns)
                )
            ),
        )
    )
    counts = np.zeros(2)
    means = np.zeros((2, FEATURE_COUNT))
    covariances = np.zeros((2, FEATURE_COUNT, FEATURE_COUNT))
    for label, count, mean, upper_triangle in class_stats.collect():
        counts[label], means[label] = count, mean
        covariances[label, rows, columns] = covariances[label, columns, rows] = (
            upper_triangle
        )
    return counts, means, covariances
