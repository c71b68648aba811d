"""Schemas and readers for the input tables. Each is a file or folder named `<table>.parquet` in the data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from phrasewatch.sources.folders import Folder

# Bytes of Parquet per core in each micro-batch when reading a backlog.
BATCH_BYTES_PER_CORE = 64 << 20

SCHEMAS = {
    "log_messages": (
        "message_id bigint, partition_no bigint, offset_no bigint, record_time timestamp, "
        "source_name string, payload string"
    ),
    "log_files": "file_id bigint, object_key string, modified_at timestamp, body string",
    "ranked_patterns": "window_end timestamp, pattern string, occurrence bigint, score double",
    "pattern_matches": "match_id bigint, match_time timestamp, pattern string, occurrence int",
    "pattern_rollups": "rollup_time timestamp, pattern string, occurrence bigint",
    "alert_labels": "message_id bigint, is_alert boolean",
    "pattern_lists": "row_id bigint, list_name string, csv_row string",
    "job_settings": "profile_name string, settings_text string",
    "viewer_cursors": "viewer_id bigint, last_id bigint, polled_at timestamp",
}


def read_table(
    spark: SparkSession, data_dir: str, name: str, *, spread: bool = False
) -> DataFrame:
    """Read an input table.

    Set `spread` before expensive per-row work: a table with fewer input splits than the cluster has cores is then
    repartitioned across all cores. Larger tables keep their partitioning.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    return _repartition_to_cores(df, scan=df) if spread else df


def stream_table(
    spark: SparkSession, data_dir: str, name: str, *, spread: bool = False
) -> DataFrame:
    """Read an input table as a file stream with size-limited micro-batches."""
    path = f"{data_dir}/{name}.parquet"
    if Folder(spark, path).is_file():
        # The file stream source accepts a folder or a glob, but not a single file path.
        path = f"{data_dir}/{{{name}.parquet}}"
    df = (
        spark.readStream.schema(SCHEMAS[name])
        .options(**batch_limit_options(spark))
        .parquet(path)
    )
    return (
        _repartition_to_cores(df, scan=read_table(spark, data_dir, name))
        if spread
        else df
    )


def batch_limit_options(spark: SparkSession) -> dict[str, int]:
    """Return file stream options that cap micro-batch size, so a restart replays one batch, not the whole backlog."""
    return {
        "maxBytesPerTrigger": BATCH_BYTES_PER_CORE
        * spark.sparkContext.defaultParallelism
    }


def _repartition_to_cores(df: DataFrame, scan: DataFrame) -> DataFrame:
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, df.columns[0])
        if scan.rdd.getNumPartitions() < num_cores
        else df
    )
