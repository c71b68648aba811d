"""End-to-end batch pipeline from log files to totals per pattern."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phrasewatch.jobs.ingest import publish_files
from phrasewatch.operators.active import get_active_patterns
from phrasewatch.operators.matching import match_lines
from phrasewatch.operators.messages import (
    decode_entries,
    extract_log_lines,
    fall_back_to_record_time,
)
from phrasewatch.operators.mining import recognize
from phrasewatch.operators.rollups import to_match_rows, rollup_matches
from phrasewatch.settings import Settings
from phrasewatch.sources.store import Store
from phrasewatch.sources.topics import FolderTopic

PIPELINE_NAME = "files_to_totals"

_FILE_ID_SCHEMA = "file_id bigint"


def run_files_to_totals(
    files: DataFrame, store: Store, settings: Settings
) -> DataFrame:
    """Publish the files, rank their patterns, match all their lines, and return the totals per active pattern.

    Each line is timestamped with its file's `modified_at`, and each step reads the stored output of the previous one.
    Reruns are idempotent: each file is published only once and the other tables are overwritten. All tables are scoped
    to this job, so those of streaming jobs in the same store are unaffected.
    """
    store = store.of_job(PIPELINE_NAME)
    topic = FolderTopic(store.root / "file_messages", headers=_FILE_ID_SCHEMA)
    ranked_table = store.table("ranked")
    matches_table = store.table("matches", extra_columns=_FILE_ID_SCHEMA)
    origin = F.lit("recomputed")

    unpublished_files = files.join(
        topic.read().select("file_id").distinct(), "file_id", "left_anti"
    )
    publish_files(unpublished_files, topic, sent_at=F.col("modified_at"))
    messages = topic.read()

    ranked_table.replace(
        recognize(
            extract_log_lines(messages), settings.min_occurrence, settings.top_k
        ).withColumn("origin", origin)
    )

    matches = match_lines(
        fall_back_to_record_time(decode_entries(messages)),
        get_active_patterns(ranked_table.read(), settings.top_k),
    )
    matches_table.replace(to_match_rows(matches, after_id=-1))
    store.table("rollups").replace(
        rollup_matches(matches_table.read()).withColumn("origin", origin)
    )

    return (
        matches_table.read()
        .groupBy("pattern")
        .agg(
            F.count("*").alias("matched_lines"),
            F.count_distinct("file_id").alias("matched_files"),
        )
    )
