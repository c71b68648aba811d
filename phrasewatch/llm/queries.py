"""Queries that run each corpus operator with its default settings on a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasewatch.llm import bpe
from phrasewatch.llm.columns import sanitize_text
from phrasewatch.llm.host_rules import apply_host_rules
from phrasewatch.llm.jaccard_join import cluster_near_duplicates
from phrasewatch.llm.knn_join import quantize, top_k_inner_products
from phrasewatch.llm.license_scan import scan_licenses
from phrasewatch.llm.line_dedup import remove_duplicate_chunks
from phrasewatch.llm.mixing import MixConfig, round_robin_weights, with_repeat_counts
from phrasewatch.llm.quality_classifier import (
    QualityModel,
    fit_quality_model,
    quality_features,
)
from phrasewatch.llm.tables import read_documents, read_embeddings, read_labels
from phrasewatch.llm.token_counts import token_count
from phrasewatch.llm.vocabulary import (
    read_rank_file,
    read_tokenizer_json,
    resolve_tokenizer_path,
)
from phrasewatch.session import materialize

DEFAULT_MIX = MixConfig(round_robin_weights([5, 2, 1]), budget=1.5, max_epochs=2)
RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_JSON = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained without the labels of the held-out third."""
    features = materialize(_extract_features(read_documents(spark, data_dir)))
    model = _fit_on_training_fold(features, read_labels(spark, data_dir))
    scored = features.select(
        "doc_id",
        _is_holdout().alias("held_out"),
        model.score(F.col("features")).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the default mix samples from each document, with its source's size and target."""
    mixed = with_repeat_counts(
        read_documents(spark, data_dir).select("doc_id", "text", "source"), DEFAULT_MIX
    )
    sampled_words = F.col("size") * F.col("repeats")
    return mixed.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "repeats",
        "source",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove chunks of lines that occur earlier in the corpus, and report how much was removed per document."""
    return remove_duplicate_chunks(
        read_documents(spark, data_dir).select("doc_id", "text")
    )


def host_rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts, failed rules and `kept` flag. The source is used as the host."""
    return apply_host_rules(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap("failed_rules", F.lit(["too_short", "repeated_words"])).alias(
            "base_failed"
        ),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
        "host",
        "host_rate",
        "host_ok",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded bytes."""
    return tokenize_documents(read_documents(spark, data_dir)).drop("token_ids")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's length in bytes and tokens, and whether it exceeds the context window."""
    vocabulary = read_tokenizer_json(resolve_tokenizer_path(TOKENIZER_JSON))
    counts = read_documents(spark, data_dir).select(
        "doc_id",
        F.octet_length(sanitize_text(F.col("text"))).cast("long").alias("n_bytes"),
        token_count(F.col("text"), vocabulary).alias("n_tokens"),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and edge count (five-word shingles, Jaccard threshold 0.8)."""
    return cluster_near_duplicates(read_documents(spark, data_dir))


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses, matched by name or template. The score is the highest containment, or 0."""

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.word").cast("long").alias("first_word"),
        F.array_max("places.word").cast("long").alias("last_word"),
        format_labels(F.col("places.label")).alias("base_labels"),
        format_labels(F.concat("places.label", "blocks.label")).alias("labels"),
        F.coalesce(F.array_max("blocks.containment"), F.lit(0.0)).alias("score"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each vector whose id is a multiple of 100, return the top 10 other vectors by quantised inner product."""
    vectors = read_embeddings(spark, data_dir).select(
        "vec_id", quantize(F.col("embedding"), 1024).alias("vector")
    )
    return top_k_inner_products(
        vectors.filter(F.col("vec_id") % 100 == 0), vectors, k=10
    )


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the classifier used by `quality_scores` and return it for scoring arbitrary texts."""
    return _fit_on_training_fold(
        _extract_features(read_documents(spark, data_dir)), read_labels(spark, data_dir)
    )


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenise each row, returning `doc_id`, `n_tokens`, digests of the ids and decoded bytes, and `token_ids`."""
    vocabulary = read_rank_file(resolve_tokenizer_path(RANK_FILE, tokenizer_dir))
    token_ids = F.col("trip.token_ids")
    return docs.select(
        "doc_id", bpe.encode_and_decode(F.col("text"), vocabulary).alias("trip")
    ).select(
        "doc_id",
        F.size(token_ids).cast("long").alias("n_tokens"),
        bpe.token_ids_digest(token_ids).alias("ids_sha256"),
        "trip.decoded_sha256",
        token_ids,
    )


def _extract_features(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", quality_features(F.col("text")).alias("features"))


def _is_holdout() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def _fit_on_training_fold(features: DataFrame, labels: DataFrame) -> QualityModel:
    train_labels = (
        labels.filter(~_is_holdout())
        .select("doc_id", F.col("quality").alias("label"))
        .distinct()
    )
    return fit_quality_model(features.join(train_labels, "doc_id"))
