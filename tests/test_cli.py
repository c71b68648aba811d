import pytest

from phrasewatch.cli import main
from phrasewatch.sources.topics import FolderTopic
from tests.support import timestamp_at, make_df, make_message_rows, rows


@pytest.fixture
def command(store, tmp_path, capsys):
    """Provide a function that runs a CLI command against the test store and returns its stdout."""
    settings_path = tmp_path / "settings.properties"
    settings_path.write_text(
        "patternMinOccurrence = 2\ntopKnum = 1\npatternBatchSize = 100\ngrafanaBatchSize = 10\nconsumerGroup = audit\n"
    )

    def run(*args):
        assert (
            main(
                [
                    *map(str, args),
                    "--store",
                    store.root.path,
                    "--settings",
                    str(settings_path),
                ]
            )
            == 0
        )
        return capsys.readouterr().out

    return run


@pytest.fixture
def log_file(tmp_path):
    path = tmp_path / "landing" / "app.log"
    path.parent.mkdir()
    path.write_text("disk 1 is full\ndisk 2 is full\n\nall is well\n")
    return path


def test_end_to_end_from_log_file_to_viewer_and_archive(command, store, log_file):
    assert command("ship", log_file) == "sent 4 messages\n"
    command("recognize", "--backlog")
    assert store.table("ranked").read().isEmpty()
    command("recognize", "--close-windows")
    command("match", "--close-windows")

    assert "is full" in command("show", "ranked")
    assert command("view", "--polls", 2, "--pause-seconds", 0).split() == [
        "2",
        "is",
        "full",
    ]

    command("follow-matches", "--close-windows")
    for maintenance_command in (
        "rebuild-rollups",
        "build-tiers",
        "compact-ranked",
        "compact-ranked",
    ):
        command(maintenance_command)
    command("purge-matches", "--keep-seconds", 0)

    for name in ("totals", "bursts", "day_rollups", "ranked"):
        assert rows(store.any_table(name).read(), "pattern", "occurrence") == [
            ("is full", 2)
        ]
    assert (
        store.table("matches").read().count(),
        store.table("archived_matches").read().count(),
    ) == (0, 2)

    command("ship", log_file)
    command("match", "--backlog")
    assert command("view", "--polls", 1).split() == ["2", "is", "full"]
    superseded = command("list-superseded")
    assert (
        "/ranked/rewritten/" in superseded
        and "/viewers/0/bookmark/versions/" in superseded
    )


def test_ship_folder_sends_each_file_once(command, store, log_file, tmp_path):
    command("ship-folder", "--backlog", log_file.parent)
    log_file.with_name("more.log").write_text("disk 3 is full")
    command("ship-folder", "--backlog", log_file.parent)
    (tmp_path / "watch.csv").write_text('"is full",page someone\n')

    command("match-list", "--close-windows", tmp_path / "watch.csv")
    command("compact")
    command("parse", "--strict")

    assert rows(store.table("receipts").read(), "messages") == [(1,), (4,)]
    assert (
        sum(
            count
            for (count,) in rows(store.table("watch_hits").read(), "matched_lines")
        )
        == 3
    )
    assert store.table("entries").read().count() == 5


def test_recognize_and_match_output_equals_backfill(spark, command, store):
    messages = make_df(
        spark,
        "log_messages",
        make_message_rows([(1, "a b"), (2, "a b"), (61, "a b c")]),
    )
    FolderTopic(store.root / "topics" / "log-entry").publish(messages)

    command("recognize-and-match", "--close-windows")
    command("backfill-ranked")
    command("backfill-matches")

    for name in ("matches", "replayed_matches"):
        assert rows(store.table(name).read(), "record_time", "pattern") == [
            (timestamp_at(61), "a b")
        ]


def test_resumes_from_consumer_group_offsets_and_records_window_closings(
    spark, command, store, tmp_path
):
    for line in [(1, "read"), (65, "waiting")]:
        FolderTopic(store.root / "topics" / "log-entry").publish(
            make_df(spark, "log_messages", make_message_rows([line]))
        )
    (tmp_path / "offsets.csv").write_text("0,1\n")

    command("take-over", "--backlog", "--offsets", tmp_path / "offsets.csv")
    command("record-closings", "--backlog")

    delivered = command("show", "delivered", "--of-group", "audit")
    assert "waiting" in delivered and "read" not in delivered
    assert rows(store.table("minute_closings").read()) == [(timestamp_at(60), 1, 0)]


def test_files_to_totals_prints_totals(command, log_file):
    assert "|is full|2 " in command("files-to-totals", log_file)


def test_report_writes_parquet_output(spark, awkward_tables, tmp_path):
    main(
        [
            "report",
            "ranked_table_audit",
            "--data",
            awkward_tables.folder,
            "--out",
            str(tmp_path / "audit"),
        ]
    )

    assert spark.read.parquet(str(tmp_path / "audit")).count() == 9


def test_invalid_settings_exit_before_writing(tmp_path, capsys):
    settings_path = tmp_path / "settings.properties"
    settings_path.write_text("topKnum = none")

    with pytest.raises(SystemExit, match="2"):
        main(
            [
                "recognize",
                "--store",
                str(tmp_path / "store"),
                "--settings",
                str(settings_path),
            ]
        )

    assert "patternMinOccurrence is missing; topKnum must be" in capsys.readouterr().err
    assert not (tmp_path / "store").exists()
