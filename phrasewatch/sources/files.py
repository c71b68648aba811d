"""Readers for log files and CSV pattern lists on a file system or object store."""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from phrasewatch.functions.text import split_lines
from phrasewatch.sources.folders import Folder


def read_log_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read UTF-8 text files into the `log_files` schema, plus a `lines_before` line offset.

    Each file yields many rows with the same `file_id`, each `body` holding complete lines, so that large files can be
    read in parallel. `lines_before` counts the preceding lines in the row's own input split and in all earlier splits.
    Computing it requires a shuffle, which Spark optimizes away if the column is unused.
    """
    metadata = F.col("_metadata")
    df = spark.read.text(list(paths)).select(
        *_file_columns(
            metadata.file_path, metadata.file_modification_time, metadata.file_size
        ),
        F.concat(F.make_valid_utf8("value"), F.lit("\n")).alias("body"),
        metadata.file_block_start.alias("split"),
    )
    line_count = F.size(split_lines("body"))

    def sum_preceding(
        value: Column, partition_cols: Sequence[str], order_col: str
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.coalesce(F.sum(value).over(window), F.lit(0))

    split_keys = ["file_id", "split"]
    split_offsets_df = (
        df.groupBy(*split_keys)
        .agg(F.sum(line_count).alias("lines"))
        .withColumn(
            "in_earlier_splits", sum_preceding(F.col("lines"), ["file_id"], "split")
        )
        # This no-op aggregation tells the optimizer that the join keys are unique, so it can eliminate an unused join.
        .groupBy(*split_keys)
        .agg(F.max("in_earlier_splits").alias("in_earlier_splits"))
    )
    return (
        df.withColumn("row_no", F.monotonically_increasing_id())
        .withColumn("in_own_split", sum_preceding(line_count, split_keys, "row_no"))
        .join(split_offsets_df, split_keys, "left")
        .withColumn("lines_before", F.col("in_earlier_splits") + F.col("in_own_split"))
        .select("file_id", "object_key", "modified_at", "body", "lines_before")
    )


def list_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the `file_id`, `object_key`, `modified_at` and `size` of a folder's files without opening them.

    A re-uploaded file gets a new ID. Names that start with a dot or an underscore are skipped.
    """
    df = spark.read.format("binaryFile").load(folder, recursiveFileLookup=True)
    non_empty = df.select(
        "_metadata.file_path", "_metadata.file_modification_time", "_metadata.file_size"
    ).toArrow()
    # Spark's file listing includes empty files, but the scan returns no rows for them.
    scanned_uris = set(map(_normalize_uri, non_empty["file_path"].to_pylist()))
    empty_files = [
        {
            "file_path": uri,
            "file_modification_time": resolve_object_key(spark, uri).modified_at(),
            "file_size": 0,
        }
        for uri in map(_normalize_uri, df.inputFiles())
        if uri not in scanned_uris
    ]
    files_df = spark.createDataFrame(
        pa.concat_tables(
            [non_empty, pa.Table.from_pylist(empty_files, non_empty.schema)]
        )
    )
    return files_df.select(
        *_file_columns(*map(F.col, files_df.columns)), F.col("file_size").alias("size")
    )


def resolve_object_key(spark: SparkSession, object_key: str) -> Folder:
    """Resolve an `object_key` URI to the file it refers to."""
    return Folder(spark, unquote(object_key))


def read_csv_rows(spark: SparkSession, path: str) -> DataFrame:
    """Read the unparsed lines of a CSV file into a `csv_row` column."""
    return spark.read.text(path).select(F.col("value").alias("csv_row"))


def resolve_object_path(name: str, bucket: str | None) -> str:
    """Resolve a relative name to an S3 path if a bucket is configured; otherwise return it unchanged."""
    return (
        f"s3a://{bucket}/{name}"
        if bucket and ":" not in name and not name.startswith(("/", "."))
        else name
    )


def _file_columns(uri: Column, modified_at: Column, size: Column) -> list[Column]:
    file_id = F.xxhash64(uri, modified_at, size)
    return [
        file_id.alias("file_id"),
        uri.alias("object_key"),
        modified_at.alias("modified_at"),
    ]


def _normalize_uri(uri: str) -> str:
    return uri.replace(":///", ":/", 1)
