"""Input readers and helpers shared by multiple plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasewatch.operators.active import get_active_patterns
from phrasewatch.operators.messages import split_large_files, extract_log_lines
from phrasewatch.operators.mining import with_window_end
from phrasewatch.operators.pattern_lists import parse_pattern_list
from phrasewatch.sources.store import Store
from phrasewatch.sources.tables import read_table, stream_table
from phrasewatch.streaming.run import StreamRun


def files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored log files, splitting large files into chunks."""
    return split_large_files(read_table(spark, data_dir, "log_files", spread=True))


def read_file_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored log files as a stream."""
    return split_large_files(stream_table(spark, data_dir, "log_files", spread=True))


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the topic's retained messages, partitioned for parallel decoding on all cores."""
    return read_table(spark, data_dir, "log_messages", spread=True)


def read_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the topic's retained messages as a stream."""
    return stream_table(spark, data_dir, "log_messages", spread=True)


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the topic's log lines, each with the `window_end` of its one-minute window."""
    return with_window_end(extract_log_lines(messages(spark, data_dir)))


def load_active_patterns(spark: SparkSession, data_dir: str) -> list[str]:
    """Return the currently active patterns, as a matcher would load them."""
    return get_active_patterns(read_table(spark, data_dir, "ranked_patterns"))


def read_pattern_list(spark: SparkSession, data_dir: str, list_name: str) -> DataFrame:
    """Read the patterns in a manually maintained list."""
    return parse_pattern_list(
        read_table(spark, data_dir, "pattern_lists").filter(
            F.col("list_name") == list_name
        )
    )


def create_backlog_run(spark: SparkSession) -> StreamRun:
    """Create a streaming run that processes all available input, using its own scratch store."""
    return StreamRun(Store.scratch(spark), backlog=True)
