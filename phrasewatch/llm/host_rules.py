"""Quality rules evaluated per document, then aggregated to evaluate each host.

A host's failure rate is shrunk towards a beta prior fitted to all hosts, so 2 failures out of 2 pages do not reject a
host, while 600 out of 1,000 do. The texts are scanned once; only their counts are materialized and joined.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phrasewatch.llm.text_statistics import TextCounts, text_counts
from phrasewatch.operators.joins import join_lookup
from phrasewatch.session import materialize

# Lower and upper bounds on the prior strength, as an equivalent number of documents.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 1000.0
_HOST_REGEX = (
    r"^\s*(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:\s]*)"
)


def default_rules() -> dict[str, Column]:
    """Return named predicates on the `TextCounts` columns, each true when a document fails the rule."""
    n_words = F.col("n_words")
    n_chars = F.col("word_chars")
    return {
        "too_short": n_words < 50,
        "repeated_words": 100 * F.col("n_repeat_words") > 50 * n_words,
        "repeated_lines": 2 * F.col("n_dup_lines") > F.col("n_lines"),
        "symbols": 10 * F.col("n_symbols") > n_words,
        "word_length": ~n_chars.between(2 * n_words, 12 * n_words),
    }


def extract_host(address: Column) -> Column:
    """Extract the lowercase host, without `www.`, from a URL or bare hostname. Return null if there is none."""
    host = F.regexp_extract(F.lower(address.cast("string")), _HOST_REGEX, 1)
    return F.nullif(F.rtrim(host, F.lit(".")), F.lit(""))


@dataclass(frozen=True)
class BetaPrior:
    """A beta prior on host failure rates, given by its mean and its strength (equivalent number of documents)."""

    mean: float
    strength: float

    @classmethod
    def fit(cls, host_stats: DataFrame) -> BetaPrior:
        """Fit a beta-binomial model to `host_failures` out of `host_docs` by the method of moments.

        Hosts are weighted equally so that the largest does not dominate the prior it is evaluated against. If there
        is no overdispersion, or it cannot be estimated, the maximum prior strength is used.
        """
        rate = F.col("host_failures") / F.col("host_docs")
        mean, variance, mean_inv_docs = host_stats.agg(
            F.avg(rate), F.var_samp(rate), F.avg(1 / F.col("host_docs"))
        ).first()
        if not variance or mean_inv_docs == 1:
            return cls(mean or 0.0, _STRONGEST_PRIOR)
        correlation = (variance / (mean * (1 - mean)) - mean_inv_docs) / (
            1 - mean_inv_docs
        )
        strength = 1 / correlation - 1 if correlation > 0 else _STRONGEST_PRIOR
        return cls(mean, min(max(strength, _WEAKEST_PRIOR), _STRONGEST_PRIOR))

    def posterior(self, n_failures: Column, n_docs: Column) -> tuple[Column, Column]:
        """Return the posterior mean and standard deviation of a host's failure rate."""
        rate = (n_failures + self.mean * self.strength) / (n_docs + self.strength)
        return rate, F.sqrt(rate * (1 - rate) / (n_docs + self.strength + 1))


def evaluate_hosts(
    rule_results: DataFrame,
    *,
    max_failure_rate: float = 0.5,
    min_deviations: float = 2.0,
) -> DataFrame:
    """Aggregate rows of `host` and `failed_rules` into `host_docs`, `host_failures`, `host_rate` and `host_ok` per host.

    A host fails if its posterior failure rate exceeds `max_failure_rate` and is also more than `min_deviations`
    standard deviations above the prior mean, so a uniformly low-quality corpus does not penalize individual hosts.
    Rows with a null host are excluded.
    """
    host_stats = materialize(
        rule_results.filter(F.col("host").isNotNull())
        .groupBy("host")
        .agg(
            F.count("*").alias("host_docs"),
            F.count_if(F.size("failed_rules") > 0).alias("host_failures"),
        )
    )
    prior = BetaPrior.fit(host_stats)
    rate, stddev = prior.posterior(F.col("host_failures"), F.col("host_docs"))
    threshold = F.greatest(
        F.lit(max_failure_rate), prior.mean + min_deviations * stddev
    )
    return host_stats.withColumns({"host_rate": rate, "host_ok": rate <= threshold})


def apply_host_rules(
    docs: DataFrame,
    *,
    address: str = "source",
    rules: Mapping[str, Column] | None = None,
    max_failure_rate: float = 0.5,
) -> DataFrame:
    """Return one row per input row with `doc_id`, its `TextCounts`, `failed_rules`, its host's result, and `kept`.

    `address` is the name of the column containing each document's URL or host. A document is kept if it passes all
    `rules` (`default_rules` if omitted) and its host passes (see `evaluate_hosts`).

    Null text is treated as empty and is therefore too short; long text is not truncated. A document without a host
    has a null `host_rate` and is evaluated on the document rules alone. `doc_id` is passed through, even if null.
    Duplicate rows are each counted and returned, other columns are ignored, and empty input yields an empty result.
    """
    rules = default_rules() if rules is None else rules
    failed_rules = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in rules.items()))
    )
    rule_results = materialize(
        docs.select(
            "doc_id",
            extract_host(F.col(address)).alias("host"),
            text_counts(F.col("text")).alias("counts"),
        )
        .select("doc_id", "host", "counts.*")
        .withColumn("failed_rules", failed_rules)
    )
    host_ok = F.coalesce("host_ok", F.lit(True))
    return join_lookup(
        rule_results,
        evaluate_hosts(rule_results, max_failure_rate=max_failure_rate),
        ["host"],
        "left",
    ).select(
        "doc_id",
        *TextCounts._fields,
        "failed_rules",
        "host",
        "host_rate",
        host_ok.alias("host_ok"),
        (host_ok & (F.size("failed_rules") == 0)).alias("kept"),
    )
