"""Tests that the batch jobs are safe to interrupt and rerun."""

import pytest
from pyspark.errors import PySparkException

from phrasewatch.jobs import backfill, chain, ingest, maintenance, viewer
from phrasewatch.settings import Settings
from phrasewatch.sources.folders import StagingFolder
from phrasewatch.sources.topics import FolderTopic
from tests.support import EPOCH, timestamp_at, make_df, make_message_rows, rows

TOP_1_SETTINGS = Settings(min_occurrence=2, top_k=1)


def make_messages_df(spark, *timed_lines):
    return make_df(spark, "log_messages", make_message_rows(timed_lines))


@pytest.mark.parametrize(
    ("bodies", "sent"), [(["a\n\na", None], 3), ([""], 0), ([], 0)]
)
def test_publish_files_returns_message_count(spark, store, bodies, sent):
    topic = FolderTopic(store.root / "topic")
    files_df = make_df(
        spark,
        "log_files",
        [
            (file_id, "a.log", timestamp_at(0), body)
            for file_id, body in enumerate(bodies)
        ],
    )

    assert ingest.publish_files(files_df, topic) == topic.read().count() == sent


def test_strict_mode_fails_on_rejected_message_and_leaves_tables_unchanged(
    spark, store
):
    ingest.validate_and_store_messages(
        make_messages_df(spark, (0, "good")), store, strict=True
    )

    with pytest.raises(PySparkException, match="message 2 was rejected: not_object"):
        ingest.validate_and_store_messages(
            make_messages_df(spark, (0, "other"), (1, None)), store, strict=True
        )

    assert rows(store.table("entries").read(), "log") == [("good",)]


def test_backfill_overwrites_only_minutes_with_lines_and_is_idempotent(spark, store):
    existing_rows = [
        (timestamp_at(end), "old", 300, 600.0) for end in (60, 120, 180, 180)
    ]
    maintenance.import_ranked(make_df(spark, "ranked_patterns", existing_rows), store)

    for _ in range(2):
        backfill.backfill_rankings(
            make_messages_df(spark, (1, "new"), (2, "new"), (61, ""), (121, None)),
            store,
            TOP_1_SETTINGS,
        )

    assert rows(store.table("ranked").read(), "window_end", "pattern", "origin") == [
        (timestamp_at(60), "new", "recomputed"),
        (timestamp_at(180), "old", "stored"),
        (timestamp_at(180), "old", "stored"),
    ]
    assert rows(store.table("backfill_quarantine").read(), "message_id", "reason") == [
        (4, "not_object")
    ]


def test_match_backfill_overwrites_previous_run(spark, store):
    for pattern in ("a", "b"):
        ranked_df = make_df(
            spark, "ranked_patterns", [(timestamp_at(0), pattern, 300, 600.0)]
        )
        backfill.backfill_matches(
            make_messages_df(spark, (1, "a b"), (2, "a")),
            ranked_df,
            store,
            TOP_1_SETTINGS,
        )

    assert rows(store.table("replayed_matches").read(), "message_id", "pattern") == [
        (1, "b")
    ]


def test_pipeline_rerun_with_new_file_counts_each_file_once_and_leaves_other_tables_unchanged(
    spark, store
):
    files = [
        (1, "a.log", timestamp_at(0), "disk full\ndisk full\nok"),
        (2, "a.log", timestamp_at(1), "the disk fully"),
    ]
    maintenance.import_matches(
        make_df(spark, "pattern_matches", [(7, timestamp_at(0), "streamed", 1)]), store
    )

    for file_count in (1, 2):
        totals_df = chain.run_files_to_totals(
            make_df(spark, "log_files", files[:file_count]), store, TOP_1_SETTINGS
        )

    assert rows(totals_df) == [("disk full", 3, 2)]
    pipeline_rollups_df = store.of_job(chain.PIPELINE_NAME).table("rollups").read()
    assert rows(pipeline_rollups_df, "second_start", "occurrence") == [
        (timestamp_at(0), 2),
        (timestamp_at(1), 1),
    ]
    assert rows(store.table("matches").read(), "match_id", "pattern") == [
        (7, "streamed")
    ]


def test_rebuild_rollups_is_idempotent(spark, store):
    maintenance.import_rollups(
        make_df(
            spark,
            "pattern_rollups",
            [(timestamp_at(0.1), "a", 9), (timestamp_at(1), "a", 4)],
        ),
        store,
    )
    matches_df = make_df(
        spark,
        "pattern_matches",
        [
            (1, timestamp_at(0.5), "a", 1),
            (2, timestamp_at(0.6), "a", 1),
            (3, timestamp_at(0), "b", 1),
        ],
    )

    for _ in range(2):
        maintenance.rebuild_rollups(matches_df, store)

    rollups = rows(
        store.table("rollups").read(), "second_start", "pattern", "occurrence"
    )
    assert rollups == [
        (timestamp_at(0), "a", 2),
        (timestamp_at(0), "b", 1),
        (timestamp_at(1), "a", 4),
    ]


def test_archive_can_be_retried_after_crash_before_purge(spark, store, monkeypatch):
    matches = [
        (1, EPOCH, None, None),
        (2, timestamp_at(0), "a", 1),
        (3, timestamp_at(0.001), "a", 1),
    ]
    maintenance.import_matches(make_df(spark, "pattern_matches", matches), store)
    original_publish = StagingFolder.publish_as

    def publish_then_fail(staging, target):
        original_publish(staging, target)
        raise OSError("the machine is gone")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(StagingFolder, "publish_as", publish_then_fail)
        maintenance.archive_matches(store, timestamp_at(0))
    assert store.table("matches").read().count() == 3
    for _ in range(2):
        maintenance.archive_matches(store, timestamp_at(0))

    assert rows(store.table("archived_matches").read(), "match_id") == [(1,), (2,)]
    assert rows(store.table("matches").read(), "match_id") == [(3,)]


def test_viewers_resume_from_saved_cursors(spark, store):
    matches = [
        (2, timestamp_at(540), "p", 1),
        (3, timestamp_at(300), "p", 1),
        (4, timestamp_at(360), "p", 1),
        (5, timestamp_at(420), "p", 1),
    ]
    polls_df = make_df(
        spark,
        "viewer_cursors",
        [
            (1, 2, timestamp_at(600)),
            (2, 99, timestamp_at(600)),
            (3, None, timestamp_at(9_000)),
        ],
    )

    def poll():
        return rows(
            viewer.poll_viewers(
                make_df(spark, "pattern_matches", matches), polls_df, store
            )
        )

    assert poll() == [(1, "p", 2, 5, 5)]
    assert rows(store.snapshot("cursors").read()) == [(1, 5), (2, 99), (3, None)]
    assert poll() == []
    matches.append((6, timestamp_at(400), "q", 1))
    assert poll() == [(1, "q", 1, 6, 6)]
