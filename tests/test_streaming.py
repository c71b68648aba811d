"""Test streaming jobs across micro-batches: window closing, late data, pattern reloads, crashes and restarts."""

import os
import time

import pytest
from pyspark.errors import StreamingQueryException

from phrasewatch.operators import matching
from phrasewatch.settings import Settings
from phrasewatch.sources.folders import StagingFolder
from phrasewatch.sources.topics import FolderTopic
from phrasewatch.streaming import closings, consumers, intake, matcher, recognizer
from phrasewatch.streaming.coupled import start_recognizer_and_matcher
from phrasewatch.streaming.run import StreamRun
from phrasewatch.streaming.takeover import ConsumerGroup
from phrasewatch.streaming.windows import count_late_rows
from tests.support import (
    FileStreamSource,
    timestamp_at,
    make_df,
    make_message_rows,
    rows,
    wait_until,
)

TOP_1_SETTINGS = Settings(min_occurrence=2, top_k=1)


@pytest.fixture
def inbox(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "messages")


@pytest.fixture
def match_inbox(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "matches", "pattern_matches")


@pytest.fixture
def crash_and_resume(store, monkeypatch):
    """Return a function that crashes a job between publishing to a table and committing the batch, then restarts it."""
    original_publish = StagingFolder.publish_as

    def run_with_crash(start_job, table_name):
        def publish_then_fail(staging, target):
            original_publish(staging, target)
            if f"/{table_name}/" in target.path:
                raise OSError("the machine is gone")

        with monkeypatch.context() as patch, pytest.raises(
            (StreamingQueryException, OSError), match="is gone"
        ):
            patch.setattr(StagingFolder, "publish_as", publish_then_fail)
            start_job(StreamRun(store, backlog=True))
        start_job(StreamRun(store, backlog=True))

    return run_with_crash


def make_stream_run(store, partitions=()):
    return StreamRun(store, partitions=partitions, trigger_seconds=0.1)


def make_static_pattern_loader(spark, *patterns):
    return lambda: make_df(
        spark,
        "ranked_patterns",
        [(timestamp_at(0), pattern, 300, 600.0) for pattern in patterns],
    )


class TestRecognizer:
    def test_drops_and_counts_late_lines_after_five_second_watermark_delay(
        self, store, inbox
    ):
        ranked_table = store.table("ranked")
        with make_stream_run(store) as run:
            recognizer.start_recognizer(run, inbox.stream(), TOP_1_SETTINGS)
            inbox.deliver_lines((1, "a b"), (2, None), (64.999, "z"))
            run.catch_up()
            assert rows(ranked_table.read()) == []

            inbox.deliver_lines((3, "a b"), (65, "z"))
            run.catch_up()
            inbox.deliver_lines((4, "a b"), (5, "a b"))
            run.catch_up()

        assert rows(ranked_table.read()) == [
            (timestamp_at(60), "a b", 2, 8.0, "streamed")
        ]
        assert rows(count_late_rows(store, "recognizer")) == [(timestamp_at(60), 2)]
        assert rows(recognizer.read_quarantine(store), "payload", "reason") == [
            ("not json", "not_object")
        ]

    def test_open_window_state_survives_restart(self, store, inbox):
        for lines in ([(1, "a")], [(2, "a"), (70, "z")]):
            inbox.deliver_lines(*lines)
            with make_stream_run(store) as run:
                recognizer.start_recognizer(run, inbox.stream(), TOP_1_SETTINGS)
                run.catch_up()

        assert rows(store.table("ranked").read(), "pattern", "occurrence") == [("a", 2)]

    def test_fast_partition_does_not_close_windows_for_lagging_partitions(
        self, store, inbox
    ):
        with make_stream_run(store, partitions=[0]) as run:
            recognizer.start_recognizer(run, inbox.stream(), TOP_1_SETTINGS)
            for partition, line in [
                (1, (200, "z")),
                (0, (1, "a")),
                (1, (300, "z")),
                (0, (2, "a")),
                (0, (65, None)),
            ]:
                inbox.deliver_lines(line, partition=partition)
                run.catch_up()

        assert rows(store.table("ranked").read(), "pattern", "occurrence") == [("a", 2)]
        assert (
            len(store.root.glob("checkpoints/recognizer/windows/versions/*/*/*")) == 1
        )

    def test_window_left_open_across_runs_counts_all_lines(self, store, inbox):
        for lines in ([(1, "a"), (2, "a")], [(3, "a"), (4, "a"), (5, "a"), (65, "z")]):
            inbox.deliver_lines(*lines)
            run = StreamRun(store, backlog=True, leave_open=True)
            recognizer.start_recognizer(run, inbox.stream(), TOP_1_SETTINGS)
            recognizer.start_sliding_recognizer(run, inbox.stream(), TOP_1_SETTINGS)

        for table in ("ranked", "sliding_ranked"):
            assert rows(store.table(table).read(), "window_end", "occurrence") == [
                (timestamp_at(60), 5)
            ]

    @pytest.mark.parametrize("table", ["lines", "windows", "ranked"])
    def test_crash_recovery_does_not_duplicate_windows(
        self, store, inbox, crash_and_resume, table
    ):
        inbox.deliver_lines((1, "a"), (2, "a"), (61, "b"), (62, "b"))

        crash_and_resume(
            lambda run: recognizer.start_recognizer(
                run, inbox.stream(), TOP_1_SETTINGS
            ),
            table,
        )

        assert rows(store.table("ranked").read(), "window_end", "occurrence") == [
            (timestamp_at(60), 2),
            (timestamp_at(120), 2),
        ]
        assert rows(count_late_rows(store, "recognizer")) == []

    def test_new_pattern_is_announced_once_across_runs(self, spark, store, inbox):
        for start, log in [(0, "new"), (60, "new newer known")]:
            inbox.deliver_lines(
                *[(start + offset, word) for word in log.split() for offset in (1, 2)]
            )
            run = StreamRun(store, backlog=True)
            recognizer.start_announcer(
                run,
                inbox.stream(),
                TOP_1_SETTINGS,
                make_static_pattern_loader(spark, "known"),
            )

        announcements_df = store.table("announcements").read()
        assert rows(announcements_df, "pattern", "first_window_end") == [
            ("new", timestamp_at(60)),
            ("newer", timestamp_at(120)),
        ]

    def test_sliding_windows_close_incrementally(self, store, inbox):
        with make_stream_run(store) as run:
            recognizer.start_sliding_recognizer(
                run, inbox.stream(), TOP_1_SETTINGS, minutes=3
            )
            for lines in (
                [(1, "slow"), (61, "slow"), (125, "x")],
                [(130, "slow"), (185, "y")],
            ):
                inbox.deliver_lines(*lines)
                run.catch_up()

        assert rows(
            store.table("sliding_ranked").read(), "window_end", "occurrence"
        ) == [(timestamp_at(120), 2), (timestamp_at(180), 3)]


class TestMatcher:
    def test_patterns_reload_after_fifteen_seconds_and_match_ids_increase(
        self, spark, store, inbox
    ):
        pattern_versions = iter(
            [
                make_static_pattern_loader(spark, "old")(),
                make_static_pattern_loader(spark, "new")(),
            ]
        )
        pattern_matcher = matcher.LatestPatternsMatcher(
            pattern_versions.__next__, top_k=1, clock=iter([0, 1, 14.9, 15]).__next__
        )
        with make_stream_run(store) as run:
            matcher.start_matcher(run, inbox.stream(), pattern_matcher)
            for second in range(3):
                inbox.deliver_lines((second, "old new"))
                run.catch_up()

        matches = rows(
            store.table("matches").read(), "match_id", "match_time", "pattern"
        )
        assert [match[1:] for match in matches] == [
            (timestamp_at(0), "old"),
            (timestamp_at(1), "old"),
            (timestamp_at(2), "new"),
        ]

    def test_late_match_is_stored_but_excluded_from_rollup(self, spark, store, inbox):
        with make_stream_run(store) as run:
            matcher.start_matcher(
                run,
                inbox.stream(),
                matcher.LatestPatternsMatcher(
                    make_static_pattern_loader(spark, "a"), 1
                ),
            )
            for lines in (
                [(0.5, "a"), (1.999, "a")],
                [(0.25, "a"), (2, "a")],
                [(0.75, "a")],
            ):
                inbox.deliver_lines(*lines)
                run.catch_up()

        assert store.table("matches").read().count() == 5
        assert rows(store.table("rollups").read()) == [
            (timestamp_at(0), "a", timestamp_at(0.5), 2, "streamed")
        ]
        assert rows(count_late_rows(store, "matcher")) == [(timestamp_at(1), 1)]

    @pytest.mark.parametrize("table", ["matches", "rollups"])
    def test_crash_recovery_writes_rows_exactly_once(
        self, spark, store, inbox, crash_and_resume, table
    ):
        inbox.deliver_lines((0, "a b"), (0.5, "a"), (1, None))
        pattern_matcher = matcher.LatestPatternsMatcher(
            make_static_pattern_loader(spark, "a", "b"), 1
        )

        crash_and_resume(
            lambda run: matcher.start_matcher(run, inbox.stream(), pattern_matcher),
            table,
        )

        assert rows(store.table("matches").read(), "message_id", "pattern") == [
            (1, "a"),
            (1, "b"),
            (2, "a"),
        ]
        assert rows(store.table("rollups").read(), "pattern", "occurrence") == [
            ("a", 2),
            ("b", 1),
        ]
        assert rows(
            store.table("matcher_quarantine").read(), "message_id", "reason"
        ) == [(3, "not_object")]

    def test_unmatched_lines_advance_rollup_watermark(self, spark, store, inbox):
        with make_stream_run(store) as run:
            matcher.start_matcher(
                run,
                inbox.stream(),
                matcher.LatestPatternsMatcher(
                    make_static_pattern_loader(spark, "a"), 1
                ),
            )
            for line in [(0.5, "a"), (2, "quiet")]:
                inbox.deliver_lines(line)
                run.catch_up()

        assert rows(store.table("rollups").read(), "second_start", "occurrence") == [
            (timestamp_at(0), 1)
        ]

    def test_interrupted_backlog_resumes_from_checkpoint_without_late_rows(
        self, spark, store, inbox
    ):
        for seconds in (50, 0.5, 90, 0.25, 50.5):
            inbox.deliver_lines((seconds, "a"))
        pattern_matcher = matcher.LatestPatternsMatcher(
            make_static_pattern_loader(spark, "a"), 1
        )
        batch_sizes = []

        def match_or_fail(lines_df, messages_df):
            batch_sizes.append(messages_df.count())
            assert len(batch_sizes) != 4, "the machine is gone"
            return pattern_matcher(lines_df, messages_df)

        with pytest.raises(StreamingQueryException, match="the machine is gone"):
            matcher.start_matcher(
                StreamRun(store, backlog=True),
                inbox.stream(maxFilesPerTrigger=1),
                match_or_fail,
            )
        matcher.start_matcher(
            StreamRun(store, backlog=True),
            inbox.stream(maxFilesPerTrigger=1),
            match_or_fail,
        )

        assert batch_sizes == [1] * 6
        rollups = rows(store.table("rollups").read(), "second_start", "occurrence")
        assert rollups == [
            (timestamp_at(0), 2),
            (timestamp_at(50), 2),
            (timestamp_at(90), 1),
        ]

    @pytest.mark.parametrize(("scanned", "shard_bytes"), [(9, 99), (0, 99), (0, 1)])
    def test_watch_list_window_counts_out_of_order_lines(
        self, spark, store, inbox, monkeypatch, scanned, shard_bytes
    ):
        monkeypatch.setattr(matching, "MAX_SCANNED_PATTERNS", scanned)
        monkeypatch.setattr(matching, "MAX_AUTOMATON_BYTES", shard_bytes)
        with make_stream_run(store) as run:
            matcher.start_watch_list(
                run, inbox.stream(), make_df(spark, "pattern string", zip("abc"))
            )
            for lines in ([(1, "a"), (30, "a")], [(10, "a"), (11, "a"), (65, "z")]):
                inbox.deliver_lines(*lines)
                run.catch_up()

        assert rows(store.table("watch_hits").read()) == [(timestamp_at(0), "a", 4, 1)]

    def test_unmatched_lines_advance_watch_list_watermark(self, spark, store, inbox):
        inbox.deliver_lines((1, "a"), (65, "z"))
        with make_stream_run(store) as run:
            matcher.start_watch_list(
                run, inbox.stream(), make_df(spark, "pattern string", [("a",)])
            )
            run.catch_up()

        assert rows(store.table("watch_hits").read()) == [(timestamp_at(0), "a", 1, 1)]

    def test_matcher_loads_patterns_from_concurrent_recognizer(self, store, inbox):
        with make_stream_run(store) as run:
            start_recognizer_and_matcher(
                run, inbox.stream(), inbox.stream(), TOP_1_SETTINGS, reload_seconds=0
            )
            for lines in (
                [(1, "a b"), (2, "a b")],
                [(65, "z")],
                [(70, "then a b again")],
            ):
                inbox.deliver_lines(*lines)
                run.catch_up()

        assert rows(store.table("matches").read(), "message_id", "pattern") == [
            (4, "a b")
        ]

    def test_line_without_payload_timestamp_is_ranked_but_not_matched(
        self, store, inbox
    ):
        messages_without_timestamp = [
            (i, 0, i, timestamp_at(seconds), None, '{"log": "a"}')
            for i, seconds in enumerate((1, 2, 61))
        ]
        inbox.deliver(
            messages_without_timestamp + make_message_rows([(62, "a")], first_id=3)
        )

        start_recognizer_and_matcher(
            StreamRun(store, backlog=True),
            inbox.stream(),
            inbox.stream(),
            TOP_1_SETTINGS,
        )

        assert rows(store.table("matches").read(), "message_id") == [(3,)]
        assert (
            rows(store.table("matcher_quarantine").read(), "reason")
            == [("no_timestamp",)] * 3
        )


class TestIntake:
    def test_file_is_published_once_after_crash_before_receipt_write(
        self, spark, store, tmp_path, crash_and_resume
    ):
        source = FileStreamSource(spark, tmp_path / "files", "log_files")
        topic = FolderTopic(store.root / "topic")
        source.deliver(
            [
                (1, "a.log", timestamp_at(0), "one\n\nthree"),
                (2, "empty.log", timestamp_at(0), None),
            ]
        )

        crash_and_resume(
            lambda run: intake.start_file_shipper(run, source.stream(), topic), "topic"
        )

        assert topic.read().count() == 3
        assert rows(
            store.table("receipts").read(), "file_id", "messages", "blank_messages"
        ) == [(1, 3, 1), (2, 0, 0)]

    def test_folder_shipper_ingests_empty_old_and_overwritten_files(
        self, store, tmp_path, crash_and_resume
    ):
        landing_dir = tmp_path / "landing" / "a b%20[c]"
        topic = FolderTopic(store.root / "topic")
        landing_dir.mkdir(parents=True)
        (landing_dir / "app.log").write_text("one\ntwo\n")
        (landing_dir / "empty.log").touch()
        crash_and_resume(
            lambda run: intake.start_folder_shipper(
                run, str(landing_dir.parent), topic
            ),
            "topic",
        )

        with make_stream_run(store) as run:
            intake.start_folder_shipper(run, str(landing_dir.parent), topic)
            for name, text, days_old in [
                ("app.log", "one\ntwo\nthree\n", 0),
                ("old.log", "four", 10),
            ]:
                (landing_dir / "_upload").write_text(text)
                os.utime(landing_dir / "_upload", (0, time.time() - days_old * 86_400))
                (landing_dir / "_upload").replace(landing_dir / name)
            wait_until(lambda: store.table("receipts").read().count() >= 4)

        receipts = rows(store.table("receipts").read(), "object_key", "messages")
        file_counts = [
            (key.rpartition("/")[2], message_count) for key, message_count in receipts
        ]
        assert file_counts == [
            ("app.log", 2),
            ("app.log", 3),
            ("empty.log", 0),
            ("old.log", 1),
        ]
        assert topic.read().count() == 6

    def test_deduplicates_across_restarts_regardless_of_lateness(self, store, inbox):
        first_batch = [
            (1, 0, 1, timestamp_at(0), None, None),
            *make_message_rows([(0, "a"), (900_000, "z")], 2),
        ]
        second_batch = [
            (4, 0, 4, timestamp_at(0), None, None),
            *make_message_rows([(0, "a"), (0.001, "a")], 5),
        ]
        for messages in (first_batch, second_batch):
            inbox.deliver(messages)
            intake.start_deduplication(StreamRun(store, backlog=True), inbox.stream())

        assert rows(store.table("distinct_messages").read(), "message_id") == [
            (1,),
            (2,),
            (3,),
            (6,),
        ]


class TestMatchConsumers:
    def test_totals_are_idempotent_on_batch_replay(
        self, store, match_inbox, crash_and_resume
    ):
        for match in [(1, timestamp_at(50), "a", 2), (2, timestamp_at(10), "a", 3)]:
            match_inbox.deliver([match])
            crash_and_resume(
                lambda run: consumers.start_pattern_totals(run, match_inbox.stream()),
                "totals",
            )

        assert rows(store.snapshot("totals").read()) == [
            ("a", 5, timestamp_at(10), timestamp_at(50), 2)
        ]

    def test_open_burst_state_survives_restart(self, store, match_inbox):
        for times in ([0, 10], [20, 31.5]):
            match_inbox.deliver(
                [(int(seconds), timestamp_at(seconds), "a", 1) for seconds in times]
            )
            with make_stream_run(store) as run:
                consumers.start_pattern_bursts(run, match_inbox.stream())
                run.catch_up()

        assert rows(store.table("bursts").read()) == [
            ("a", timestamp_at(0), timestamp_at(20), 3)
        ]

    @pytest.mark.parametrize(
        "columns", [4, 5], ids=["without record time", "with record time"]
    )
    def test_host_clock_skew_does_not_drop_matches(
        self, spark, store, tmp_path, columns
    ):
        schema = "match_id bigint, match_time timestamp, pattern string, occurrence int, record_time timestamp"
        source = FileStreamSource(
            spark, tmp_path / "matches", ",".join(schema.split(",")[:columns])
        )
        topic = FolderTopic(store.root / "feed")
        with make_stream_run(store) as run:
            consumers.start_match_feed(run, source.stream(), topic)
            consumers.start_pattern_bursts(run, source.stream())
            for times in (
                [(0, 0), (1, 1), (301, 1)],
                [(2, 2), (3, 3)],
                [(4, 4), (-50, 4), (5, 5)],
                [(60, 60)],
            ):
                source.deliver(
                    [
                        (
                            0,
                            timestamp_at(match_time),
                            "a",
                            1,
                            timestamp_at(record_time),
                        )[:columns]
                        for match_time, record_time in times
                    ]
                )
                run.catch_up()

        assert rows(store.table("bursts").read()) == [
            ("a", timestamp_at(-50), timestamp_at(-50), 1),
            ("a", timestamp_at(0), timestamp_at(5), 6),
        ]
        feed = rows(
            consumers.read_match_feed(topic.read()), "window_start", "occurrence"
        )
        assert feed == [
            (timestamp_at(seconds), 1) for seconds in (-50, 0, 1, 2, 3, 4, 5)
        ]

    def test_feed_publishes_each_count_exactly_once(
        self, store, match_inbox, crash_and_resume
    ):
        topic = FolderTopic(store.root / "feed")
        match_inbox.deliver(
            [
                (1, timestamp_at(0), "a", 1),
                (2, timestamp_at(0.099), "a", 1),
                (3, timestamp_at(0.1), "a", 1),
            ]
        )

        crash_and_resume(
            lambda run: consumers.start_match_feed(run, match_inbox.stream(), topic),
            "feed",
        )

        assert rows(
            consumers.read_match_feed(topic.read()), "window_start", "occurrence"
        ) == [(timestamp_at(0), 2), (timestamp_at(0.1), 1)]


class TestMinuteClosings:
    def test_window_closes_once_after_all_partitions_advance_including_idle_ones(
        self, store, inbox
    ):
        with make_stream_run(store, partitions=[0, 1]) as run:
            closings.start_minute_closings(run, inbox.stream())
            for partition, times in [
                (0, (1, 300)),
                (1, (2, 64.999)),
                (1, (65, 3)),
                (0, (4, -10)),
            ]:
                inbox.deliver_lines(
                    *((seconds, None) for seconds in times), partition=partition
                )
                run.catch_up()

        assert rows(store.table("minute_closings").read()) == [
            (timestamp_at(0), 4, 1),
            (timestamp_at(60), 5, 1),
        ]
        assert rows(closings.build_closing_report(store)) == [
            (timestamp_at(0), 4, 1, 0, 1, 0),
            (timestamp_at(60), 5, 1, 2, 2, 1),
            (timestamp_at(120), None, None, 2, 0, 2),
            (timestamp_at(360), None, None, 1, 0, 0),
        ]


class TestTakeover:
    def test_groups_consume_unread_messages_exactly_once_with_independent_offsets(
        self, spark, store, inbox, crash_and_resume
    ):
        retained_messages = make_message_rows([(0, "read"), (1, "unread"), (2, None)])
        inbox.deliver(retained_messages)
        existing_group = ConsumerGroup(store, "known")
        new_group = ConsumerGroup(store, "new")
        existing_group.advance(
            make_df(spark, "partition_no bigint, next_offset bigint", [(0, 2)])
        )
        assert [
            group.take_over(make_df(spark, "log_messages", retained_messages))
            for group in (existing_group, new_group)
        ] == [{0: 2}, {0: 4}]

        crash_and_resume(
            lambda run: existing_group.start(run, inbox.stream()), "delivered"
        )
        inbox.deliver_lines((3, "later"))
        inbox.deliver_lines((4, "in a new partition"), partition=1)
        with make_stream_run(store) as run:
            new_group.start(run, inbox.stream())
            run.catch_up()

        assert [
            rows(group.delivered.read(), "offset_no")
            for group in (existing_group, new_group)
        ] == [[(2,), (3,)], [(4,), (5,)]]
        assert [
            rows(group.offsets.read()) for group in (existing_group, new_group)
        ] == [[(0, 4)], [(0, 5), (1, 6)]]
