"""Check that jobs that cache decoded messages use small input splits, regardless of session settings."""

import pytest
from pyspark.sql import functions as F

from phrasewatch.jobs.ingest import validate_and_store_messages
from phrasewatch.session import session_settings
from phrasewatch.streaming.matcher import start_matcher
from phrasewatch.streaming.run import StreamRun
from tests.support import FileStreamSource

NUM_FILES = 4


@pytest.fixture
def inbox(spark, tmp_path):
    """Yield a source of files with a 16 MB open cost each, in a session that would scan them all in one task."""
    source = FileStreamSource(spark, tmp_path / "messages")
    for second in range(NUM_FILES):
        source.deliver_lines((second, "a"))
    with session_settings(
        spark,
        {
            "spark.sql.files.openCostInBytes": "16m",
            "spark.sql.files.minPartitionNum": "1",
        },
    ):
        yield source


def test_matcher_reads_batch_in_small_splits(store, inbox):
    def match_all(lines_df, _):
        return lines_df.withColumn("patterns", F.array("log"))

    start_matcher(StreamRun(store, backlog=True), inbox.stream(), match_all)

    matches_df = store.table("matches").read()
    assert (matches_df.count(), len(matches_df.inputFiles())) == (NUM_FILES, NUM_FILES)


@pytest.mark.usefixtures("inbox")
def test_message_validation_reads_small_splits(spark, store, tmp_path):
    validate_and_store_messages(spark.read.parquet(str(tmp_path / "messages")), store)

    entries_df = store.table("entries").read()
    assert (entries_df.count(), len(entries_df.inputFiles())) == (NUM_FILES, NUM_FILES)
