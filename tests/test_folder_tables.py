import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from phrasewatch.sources.folder_tables import DailyTable, SnapshotTable
from phrasewatch.sources.folders import StagingFolder, Folder, CommitLog
from tests.support import timestamp_at, make_df, rows

SCHEMA = "id bigint, time timestamp"
TODAY, TOMORROW = "2025-03-10", "2025-03-11"


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path / "odd, [name] {x}"))


@pytest.fixture
def table(folder):
    return DailyTable(folder, SCHEMA, "time")


@pytest.fixture
def numbered(spark):
    """Return a factory that builds a DataFrame from ids: 0-9 are dated TODAY, 10-19 TOMORROW, and so on."""
    return lambda *ids: make_df(
        spark, SCHEMA, [(n, timestamp_at(86_400 * (n // 10) + n)) for n in ids]
    ).coalesce(1)


def ids(df):
    return [row_id for (row_id,) in rows(df, "id")]


def test_new_table_stays_empty_after_empty_writes(table, numbered):
    table.append(numbered())
    table.replace(numbered())

    assert (ids(table.read()), table.last_id("id"), table.superseded_folders()) == (
        [],
        -1,
        [],
    )


def test_append_is_idempotent_per_token(table, numbered):
    committed = [
        table.append(numbered(row_id), token)
        for row_id, token in [(1, "q-1"), (2, "q-1"), (13, "q-11")]
    ]

    assert committed == [True, False, True]
    assert (ids(table.read()), ids(table.read([TOMORROW])), table.last_id("id")) == (
        [1, 13],
        [13],
        13,
    )


def test_failed_write_leaves_table_unchanged(table, numbered):
    table.append(numbered(1, 2))
    failing_df = table.read().filter(F.assert_true(F.col("id") < 2).isNull())

    for write in (table.append, table.replace):
        with pytest.raises(PySparkException):
            write(failing_df)

    assert ids(table.read()) == [1, 2]


def test_upsert_does_not_affect_other_partitions_or_existing_readers(table, numbered):
    table.append(numbered(1, 2, 11))
    before_df = table.read()
    untouched_files = table.read([TOMORROW]).inputFiles()

    table.upsert(numbered(2, 3), ["id", "time"])

    assert (ids(before_df), ids(table.read())) == ([1, 2, 11], [1, 2, 3, 11])
    assert table.read([TOMORROW]).inputFiles() == untouched_files


def test_rewrite_preserves_concurrent_appends(table, numbered):
    table.append(numbered(1, 2))

    def drop_first_with_concurrent_append(df):
        table.append(numbered(3))
        return df.filter("id > 1")

    table.rewrite(drop_first_with_concurrent_append)

    assert ids(table.read()) == [2, 3]


def test_concurrent_rewrite_that_commits_second_is_rejected(table, numbered):
    def transform_with_concurrent_replace(df):
        table.replace(numbered(5))
        return numbered(6)

    with pytest.raises(RuntimeError, match="another job"):
        table.rewrite(transform_with_concurrent_replace)
    assert ids(table.read()) == [5]


def test_rewrite_rejects_rows_outside_target_partitions(table, numbered):
    with pytest.raises(ValueError, match=TOMORROW):
        table.rewrite(lambda _: numbered(11), [TODAY])


def test_ids_are_not_reused_after_all_rows_are_deleted(table, numbered):
    table.append(numbered(1), "first")
    table.append(numbered(7), "second")

    table.replace(numbered())

    assert (ids(table.read()), table.last_id("id")) == ([], 7)
    assert [path.rpartition("_")[2] for path in table.superseded_folders()] == ["first"]


def test_reads_prune_date_partitions(table, numbered):
    table.append(numbered(1, 11, 21, 22, 31, 41))

    assert ids(table.read_newest(2)) == [31, 41]
    assert ids(table.read_newest(3)) == [11, 21, 22, 31, 41]
    assert ids(table.read_span_of(numbered(0, 21))) == [1, 21]


def test_compaction_preserves_rows_and_respects_earlier_and_later_rewrites(
    table, numbered
):
    table.append(numbered(1, 11))
    table.rewrite(lambda _: numbered(2), [TODAY])
    for row_id in (3, 12):
        table.append(numbered(row_id), f"job-{row_id}")

    table.compact()
    assert (ids(table.read()), table.last_id("id"), table.has("job-12")) == (
        [2, 3, 11, 12],
        12,
        True,
    )
    assert not any("/appended/" in file for file in table.read().inputFiles())
    assert len(table.superseded_folders()) == 2

    table.rewrite(lambda df: df.filter("id > 11"), [TOMORROW])
    table.append(numbered(4))
    assert ids(table.read()) == [2, 3, 4, 12]


def test_ids_are_not_reused_after_purge_and_compaction(table, numbered):
    for row_id in (1, 2, 17):
        table.append(numbered(row_id))

    table.rewrite(lambda _: numbered(), [TOMORROW])
    table.compact()

    assert (ids(table.read()), table.last_id("id")) == ([1, 2], 17)


def test_supports_incremental_reads(table, numbered):
    table.append(numbered(1), "job-1")
    position = table.position()
    for row_id in (2, 3):
        table.append(numbered(row_id), f"job-{row_id}")

    assert (ids(table.read_since(position)), ids(table.read_batch("job-3"))) == (
        [2, 3],
        [3],
    )
    assert ids(table.read_newest(2)) == [2, 3]
    table.compact()
    assert (
        ids(table.read_since(position)),
        ids(table.read_since(table.position())),
    ) == ([1, 2, 3], [])


def test_append_and_poll_list_only_latest_commit_log_bucket(
    folder, table, numbered, monkeypatch
):
    for bucket in range(36):
        staging = StagingFolder(folder)
        (staging / f"day={TODAY}").create()
        CommitLog(folder, "appended").publish(
            staging, f"job-{bucket}", after=100 * bucket + 50
        )
    table.append(numbered(1), "job-36")
    listed_paths, original_glob = [], Folder.glob
    monkeypatch.setattr(
        Folder,
        "glob",
        lambda *args: listed_paths.extend(original_glob(*args)) or original_glob(*args),
    )

    position = table.position()
    table.append(numbered(table.last_id("id") + 1), "job-37")

    assert ids(table.read_since(position)) == [2]
    assert {path.split("/")[2] for path in listed_paths if "_job-" in path} == {"35"}


def test_snapshot_keeps_latest_version_and_ignores_replayed_write(folder, numbered):
    snapshot = SnapshotTable(folder, SCHEMA)

    committed = [
        snapshot.write(numbered(row_id), token)
        for row_id, token in [(1, "a"), (2, "b"), (3, "b")]
    ]

    assert (committed, ids(snapshot.read()), len(snapshot.superseded_folders())) == (
        [True, True, False],
        [2],
        1,
    )
