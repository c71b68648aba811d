"""Physical plan checks for the optimizations that keep the core queries efficient."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from phrasewatch.operators import matching
from phrasewatch.operators.matching import match_lines, match_pattern_table
from phrasewatch.operators.messages import (
    filter_accepted,
    decode_entries,
    extract_log_lines,
)
from phrasewatch.operators.mining import recognize
from phrasewatch.operators.rollups import delta_totals
from phrasewatch.plans import charts, intake
from phrasewatch.session import session_settings
from phrasewatch.sources.tables import read_table
from phrasewatch.streaming.archive import LineArchive
from phrasewatch.streaming.run import StreamRun
from tests.support import FileStreamSource, timestamp_at, make_df, physical_plan


@pytest.fixture
def table(spark, awkward_tables):
    return lambda name: read_table(spark, awkward_tables.folder, name)


def extract_plan_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_matching_avoids_shuffles_and_python_udfs_and_parses_payload_once(table):
    entries_df = filter_accepted(decode_entries(table("log_messages")))

    plan = physical_plan(
        match_lines(entries_df, ["a", "b"]).select(
            "message_id", "pattern", "payload_time"
        )
    )

    assert not re.search("Exchange|Python|Arrow", plan)
    assert plan.count("regexp_extract(") == 1
    assert "ReadSchema: struct<message_id:bigint,payload:string>" in plan


def test_watch_list_runs_in_jvm_and_avoids_shuffles_even_when_sharded(
    spark, table, monkeypatch
):
    lines_df = extract_log_lines(table("log_messages"))
    patterns_df = make_df(spark, "pattern string", zip(map(str, range(60))))
    assert not re.search(
        "Exchange|Python|Arrow",
        physical_plan(match_pattern_table(lines_df, patterns_df)),
    )

    monkeypatch.setattr(matching, "MAX_AUTOMATON_BYTES", 40)
    operators = extract_plan_operators(
        physical_plan(match_pattern_table(lines_df, patterns_df))
    )
    assert operators.count("Scan") == 3 and "Exchange" not in operators


def test_recognizer_reduces_rows_before_every_shuffle(table):
    operators = extract_plan_operators(
        physical_plan(recognize(extract_log_lines(table("log_messages"))))
    )

    pre_shuffle_operators = [
        op for op, next_op in zip(operators, operators[1:]) if next_op == "Exchange"
    ]
    assert pre_shuffle_operators == [
        "HashAggregate",
        "HashAggregate",
        "WindowGroupLimit",
    ]


def test_delta_totals_pushes_down_min_cursor_and_time_filters(table):
    plan = physical_plan(
        delta_totals(table("pattern_matches"), table("viewer_cursors"))
    )

    assert re.search(
        r"PushedFilters: .*GreaterThan\(match_id,-20\).*GreaterThan\(match_time,", plan
    )


def test_dashboard_pushes_down_time_range_filter(spark, awkward_tables):
    plan = physical_plan(charts.dashboard_minute_series(spark, awkward_tables.folder))

    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(rollup_time,.*LessThan\(rollup_time,",
        plan,
    )


def test_late_record_audit_prunes_payload_column(spark, awkward_tables):
    assert "payload" not in physical_plan(
        intake.late_record_audit(spark, awkward_tables.folder)
    )


def test_archive_range_read_supports_partition_pruning_and_row_group_skipping(
    spark, store, tmp_path
):
    source = FileStreamSource(spark, tmp_path / "messages")
    archive = LineArchive(store)
    source.deliver_lines((1, "a"), (2, "b"))
    with session_settings(spark, {"spark.sql.parquet.outputTimestampType": "INT96"}):
        archive.start(StreamRun(store, backlog=True), source.stream())

    plan = physical_plan(
        archive.lines_between(F.lit(timestamp_at(0)), F.lit(timestamp_at(60)))
    )

    assert re.search(r"PartitionFilters: .*day.*hour", plan)
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(record_time,", plan)
    (metadata,) = map(
        pq.read_metadata, (tmp_path / "store" / "archive").rglob("*.parquet")
    )
    statistics = (
        metadata.row_group(0)
        .column(metadata.schema.names.index("record_time"))
        .statistics
    )
    assert (statistics.min, statistics.max) == (timestamp_at(1), timestamp_at(2))
