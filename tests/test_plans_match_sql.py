"""Check that every deterministic plan returns the same result as its reference SQL query."""

import json
import re
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from phrasewatch.plans import (
    charts,
    charts_sql,
    intake,
    intake_sql,
    matching,
    matching_sql,
    rankings,
    rankings_sql,
    recognition,
    recognition_sql,
)
from tests.support import assert_tables_equal, physical_plan, normalize_rows

SQL_BY_TRANSFORM = {
    intake.ingest_folder_stream: intake_sql.FILE_RECEIPTS,
    intake.parse_log_messages: intake_sql.PARSED_MESSAGES,
    intake.archive_lines_stream: intake_sql.ARCHIVE_CONTENTS,
    intake.drop_resent_messages_stream: intake_sql.DEDUPLICATED_MESSAGES,
    intake.window_closing_stream: intake_sql.MINUTE_CLOSINGS,
    intake.message_quality_by_source: intake_sql.QUALITY_BY_SOURCE,
    intake.late_record_audit: intake_sql.LATE_RECORDS,
    intake.topic_throughput: intake_sql.THROUGHPUT,
    recognition.recognizer_job: recognition_sql.TOP_PER_MINUTE,
    recognition.top_patterns_per_minute: recognition_sql.TOP_PER_MINUTE,
    recognition.top_patterns_sliding_stream: recognition_sql.TOP_PER_SLIDING_WINDOW,
    recognition.new_patterns_stream: recognition_sql.FIRST_APPEARANCES,
    recognition.recognizer_backfill_upsert: recognition_sql.BACKFILLED_RANKING,
    recognition.recognizer_drop_late: recognition_sql.TOP_WITHOUT_LATE_LINES,
    recognition.recognizer_profiles: recognition_sql.TOP_PER_PROFILE,
    recognition.line_word_positions: recognition_sql.WORD_POSITIONS,
    recognition.frequent_patterns: recognition_sql.FREQUENT_PER_MINUTE,
    recognition.pattern_length_profile: recognition_sql.LENGTH_PROFILE,
    recognition.threshold_sweep: recognition_sql.THRESHOLD_SWEEP,
    recognition.pattern_extensions: recognition_sql.BEST_EXTENSIONS,
    recognition.closed_top_patterns: recognition_sql.TOP_CLOSED_PER_MINUTE,
    recognition.longest_frequent_patterns: recognition_sql.LONGEST_RUNS,
    recognition.pattern_families: recognition_sql.FAMILIES,
    recognition.masked_top_patterns: recognition_sql.TOP_MASKED_PER_MINUTE,
    recognition.emerging_patterns: recognition_sql.RISING_PER_MINUTE,
    recognition.top_patterns_overall: recognition_sql.TOP_OVERALL,
    recognition.top_patterns_by_source: recognition_sql.TOP_PER_SOURCE,
    recognition.top_patterns_by_file: recognition_sql.TOP_PER_FILE,
    recognition.source_signature_patterns: recognition_sql.SOURCE_SIGNATURES,
    recognition.unmatched_line_patterns: recognition_sql.TOP_OF_UNMATCHED_LINES,
    recognition.approx_frequent_patterns: recognition_sql.HEAVY_HITTERS_PER_LENGTH,
    matching.matcher_job: matching_sql.RAW_MATCHES,
    matching.matcher_rollup_job: matching_sql.MATCHES_PER_SECOND,
    matching.recognize_and_match_job: matching_sql.MATCHES_OF_LEARNED_PATTERNS,
    matching.files_to_totals_job: matching_sql.FILE_TOTALS,
    matching.matcher_backfill_asof: matching_sql.MATCHES_AS_OF,
    matching.parse_pattern_csv: matching_sql.VALIDATED_LIST_ROWS,
    matching.match_watch_list_stream: matching_sql.WATCH_HITS_PER_MINUTE,
    matching.match_pattern_library: matching_sql.LIBRARY_USAGE,
    matching.greedy_pattern_cover: matching_sql.GREEDY_COVER,
    matching.pattern_follows: matching_sql.FOLLOWERS,
    matching.pattern_coverage: matching_sql.COVERAGE_PER_MINUTE,
    matching.best_pattern_per_line: matching_sql.LONGEST_PATTERN_PER_LINE,
    matching.pattern_examples: matching_sql.LATEST_EXAMPLES,
    matching.pattern_busiest_sources: matching_sql.BUSIEST_SOURCES,
    matching.top_k_coverage_sweep: matching_sql.COVERAGE_PER_TOP_K,
    matching.missed_pattern_onsets: matching_sql.MISSED_ONSETS,
    matching.match_boundary_audit: matching_sql.WORD_BOUNDARIES,
    matching.pattern_cooccurrence: matching_sql.COOCCURRENCE,
    matching.match_context_lines: matching_sql.ERRORS_IN_CONTEXT,
    rankings.active_pattern_timeline: rankings_sql.ACTIVE_TIMELINE,
    rankings.ranked_table_audit: rankings_sql.WINDOW_AUDIT,
    rankings.ranked_table_compaction: rankings_sql.COMPACTED_RANKING,
    rankings.pattern_lifetimes: rankings_sql.LIFETIMES,
    rankings.ranking_churn: rankings_sql.CHURN,
    charts.viewer_delta_totals: charts_sql.DELTA_TOTALS,
    charts.pattern_totals_stream: charts_sql.PATTERN_TOTALS,
    charts.pattern_bursts_stream: charts_sql.BURSTS,
    charts.rollup_rebuild_upsert: charts_sql.MERGED_ROLLUPS,
    charts.match_retention_purge: charts_sql.RETENTION_SUMMARY,
    charts.rollup_tiers: charts_sql.TIERS,
    charts.rollup_reconciliation: charts_sql.RECONCILIATION,
    charts.dashboard_minute_series: charts_sql.MINUTE_CHART,
    charts.hourly_top_patterns: charts_sql.HOURLY_LEADERS,
    charts.trailing_five_minute_totals: charts_sql.TRAILING_TOTALS,
    charts.pattern_rate_percentiles: charts_sql.RATE_PERCENTILES,
    charts.pattern_spikes: charts_sql.SPIKES,
    charts.pattern_silences: charts_sql.SILENCES,
    charts.pattern_correlations: charts_sql.CORRELATIONS,
}


@pytest.mark.parametrize("plan", SQL_BY_TRANSFORM, ids=lambda plan: plan.__name__)
def test_plan_matches_reference_sql(spark, tables, plan):
    result_df = plan(spark, tables.folder)

    assert not re.search("CartesianProduct|NestedLoopJoin", physical_plan(result_df))
    assert_tables_equal(result_df.toArrow(), tables.query(SQL_BY_TRANSFORM[plan]))


@pytest.mark.parametrize(
    "plan",
    [
        intake.drop_resent_messages_stream,
        intake.window_closing_stream,
        matching.recognize_and_match_job,
        matching.match_watch_list_stream,
        charts.pattern_bursts_stream,
    ],
    ids=lambda plan: plan.__name__,
)
def test_backlog_in_out_of_order_batches_matches_reference_sql(
    spark, awkward_tables, tmp_path, monkeypatch, plan
):
    monkeypatch.setattr("phrasewatch.sources.tables.BATCH_BYTES_PER_CORE", 1)
    for path in Path(awkward_tables.folder).glob("*.parquet"):
        table = pq.read_table(path)
        (tmp_path / path.name).mkdir()
        for part in reversed(range(5)):
            pq.write_table(table[part::5], tmp_path / path.name / f"{part}.parquet")

    assert_tables_equal(
        plan(spark, str(tmp_path)).toArrow(),
        awkward_tables.query(SQL_BY_TRANSFORM[plan]),
    )


def test_each_file_line_becomes_message_with_ingestion_timestamp(spark, tables):
    start_time = time.time()
    messages = intake.ingest_log_files(spark, tables.folder).toArrow()

    assert_tables_equal(
        messages.drop_columns("payload"), tables.query(intake_sql.SHIPPED_LINES)
    )
    for row in messages.to_pylist():
        payload = json.loads(row["payload"])
        assert start_time <= payload.pop("timestamp") <= time.time()
        assert payload == {"log": row["log"]}


def test_feed_messages_deserialize_to_expected_counts(spark, tables):
    feed = charts.match_feed_stream(spark, tables.folder).toArrow()

    assert_tables_equal(
        feed.drop_columns("message"), tables.query(charts_sql.FEED_COUNTS)
    )
    for micros, pattern, occurrence, message in normalize_rows(feed):
        assert json.loads(message) == {
            "time": micros // 1000,
            "pattern": pattern,
            "occurrence": occurrence,
        }
