"""Convert raw documents to token ids: filter, deduplicate, mix and encode.

Each stage takes `(spark, docs, data_dir)` and processes the full output of the previous stage. Every stage except the
last preserves its input columns, including any extra ones, and every stage returns an empty result for empty input.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

from __future__ import annotations

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasewatch.llm.jaccard_join import drop_near_duplicates
from phrasewatch.llm.line_dedup import remove_duplicate_chunks
from phrasewatch.llm.mixing import mix_sources
from phrasewatch.llm.quality_classifier import filter_by_score
from phrasewatch.llm.queries import DEFAULT_MIX, tokenize_documents, train_quality_model
from phrasewatch.llm.tables import read_documents
from phrasewatch.session import build_session, new_scratch_folder


def filter_by_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the labelled documents in `data_dir`.

    Null text is scored as an empty string, and duplicate rows are either all kept or all dropped.
    """
    return filter_by_score(docs, train_quality_model(spark, data_dir))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove duplicate chunks of lines from each text, and drop documents that become blank as a result.

    `n_chars` is recomputed for modified texts. Unmodified rows, including those with null text, pass through as is.
    """
    removed_count_col = f"removed_{uuid.uuid4().hex}"
    cleaned_df = remove_duplicate_chunks(docs, count_as=removed_count_col)
    is_modified = F.col(removed_count_col) > 0
    if "n_chars" in docs.columns:
        cleaned_df = cleaned_df.withColumn(
            "n_chars", F.when(is_modified, F.length("text")).otherwise(F.col("n_chars"))
        )
    return cleaned_df.filter(~is_modified | F.col("text").rlike(r"\S")).drop(
        removed_count_col
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the row with the smallest `doc_id` (nulls last) from each group of exact and near duplicates.

    Identical rows count as duplicates, and all texts with no words are duplicates of each other.
    """
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the target source mix. Null is treated as its own source."""
    return mix_sources(docs, DEFAULT_MIX)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each row's `doc_id`, token ids, token count and round-trip digests. Null text produces no token ids."""
    return tokenize_documents(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("jaccard_join", deduplicate_documents),
    ("source_mix", mix),
    ("bpe_encoding", encode),
]


def run_pipeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in `data_dir`, materializing each stage's output in the shared directory."""
    scratch_dir = new_scratch_folder(spark)
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the token ids")
    arguments = parser.parse_args()
    run_pipeline(build_session("corpus-pipeline"), arguments.data_dir).write.parquet(
        arguments.output_dir
    )


if __name__ == "__main__":
    main()
