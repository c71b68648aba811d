"""Reference DuckDB SQL for the expected results of the plans in `intake`."""

from phrasewatch.plans.inputs_sql import DECODED_CTE, FILE_LINES_CTE, LINES_CTE

SHIPPED_LINES = f"WITH {FILE_LINES_CTE} SELECT file_id, line_no, log FROM file_lines"

FILE_RECEIPTS = f"""
WITH {FILE_LINES_CTE}
SELECT file_id, object_key, count(log) AS messages, count(*) FILTER (log = '') AS blank_messages,
       coalesce(sum(length(log)), 0)::BIGINT AS log_chars
FROM log_files LEFT JOIN file_lines USING (file_id) GROUP BY file_id, object_key
"""

PARSED_MESSAGES = f"""
WITH {DECODED_CTE}
SELECT message_id,
       CASE WHEN object IS NULL THEN 'not_object' WHEN log IS NULL THEN 'no_log' WHEN stamp IS NULL THEN 'no_timestamp'
            WHEN payload_time IS NULL THEN 'bad_time' ELSE 'ok' END AS status,
       log, payload_seconds, payload_time
FROM decoded
"""

ARCHIVE_CONTENTS = f"""
WITH {LINES_CTE}
SELECT date_trunc('hour', minute_start) AS hour_start, partition_no, count(*) AS line_count,
       min(offset_no) AS first_offset, max(offset_no) AS last_offset, sum(length(log))::BIGINT AS line_chars
FROM lines GROUP BY hour_start, partition_no
"""

DEDUPLICATED_MESSAGES = """
SELECT min(message_id) AS message_id, record_time::TIMESTAMP AS record_time, source_name, payload
FROM log_messages GROUP BY record_time, source_name, payload
"""

QUALITY_BY_SOURCE = f"""
WITH {DECODED_CTE}
SELECT coalesce(source_name, '(unknown)') AS source_name, count(*) AS messages,
       count(*) FILTER (log IS NULL) AS unreadable, count(log) FILTER (stamp IS NULL) AS untimed,
       count(*) FILTER (trim(log, ' ') = '') AS blank, max(length(log)) AS longest_line,
       unreadable / messages AS unreadable_share
FROM decoded GROUP BY 1
"""

LATE_RECORDS = """
WITH marked AS (
    SELECT partition_no, record_time::TIMESTAMP AS own_time,
           max(record_time::TIMESTAMP) OVER (
               PARTITION BY partition_no ORDER BY offset_no RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS high_mark
    FROM log_messages
)
SELECT partition_no, window_seconds, allowance_seconds, count(*) AS messages,
       count(*) FILTER (own_time < high_mark) AS out_of_order,
       count(*) FILTER (
           high_mark >= time_bucket(to_seconds(window_seconds), own_time)
                        + to_seconds(window_seconds + allowance_seconds)
       ) AS late_messages,
       late_messages / messages AS late_share
FROM marked, (VALUES (1, 1), (60, 5), (60, 30), (60, 300)) AS settings(window_seconds, allowance_seconds)
GROUP BY partition_no, window_seconds, allowance_seconds
"""

THROUGHPUT = """
WITH timed AS (SELECT *, date_trunc('minute', record_time::TIMESTAMP) AS minute_start FROM log_messages),
seconds AS (
    SELECT minute_start, count(*) AS messages, sum(coalesce(strlen(payload), 0)) AS bytes
    FROM timed GROUP BY minute_start, date_trunc('second', record_time::TIMESTAMP)
),
hosts AS (
    SELECT minute_start, count(*) AS sources, first(source_name ORDER BY messages DESC, source_name) AS busiest_source
    FROM (SELECT minute_start, source_name, count(*) AS messages FROM timed WHERE source_name IS NOT NULL GROUP BY 1, 2)
    GROUP BY minute_start
)
SELECT minute_start, sum(messages)::BIGINT AS messages, sum(bytes)::BIGINT AS payload_bytes,
       max(messages) AS peak_per_second, coalesce(max(sources), 0) AS sources, max(busiest_source) AS busiest_source
FROM seconds LEFT JOIN hosts USING (minute_start) GROUP BY minute_start
"""

SORTED_LAGS = f"""
WITH {DECODED_CTE}
SELECT coalesce(source_name, '(unknown)') AS source_name,
       list_sort(list(epoch_us(record_time) / 1e6 - stated_seconds)) AS lags
FROM decoded WHERE stated_seconds IS NOT NULL GROUP BY 1
"""

MINUTE_CLOSINGS = """
WITH timed AS (
    SELECT message_id, partition_no, record_time::TIMESTAMP AS record_time,
           date_trunc('minute', record_time::TIMESTAMP) + INTERVAL 1 MINUTE AS window_end
    FROM log_messages
),
passes AS (
    SELECT minutes.window_end, partition_no, min(message_id) AS pass_id
    FROM (SELECT DISTINCT window_end FROM timed) minutes
    JOIN timed ON record_time >= minutes.window_end + INTERVAL 5 SECONDS
    GROUP BY minutes.window_end, partition_no
),
closings AS (
    SELECT window_end, min(pass_id) AS first_pass_id,
           count(*) = (SELECT count(DISTINCT partition_no) FROM timed) AS is_closed,
           max(pass_id) AS last_pass_id, arg_max(partition_no, pass_id) AS last_partition
    FROM passes GROUP BY window_end
),
judged AS (
    SELECT *, CASE WHEN is_closed THEN last_pass_id END AS closing_message_id,
           CASE WHEN is_closed THEN last_partition END AS slowest_partition,
           coalesce(message_id > closing_message_id, false) AS is_late
    FROM timed LEFT JOIN closings USING (window_end)
)
SELECT window_end, closing_message_id, slowest_partition, count(*) FILTER (NOT is_late) AS on_time_messages,
       count(*) FILTER (is_late) AS late_messages,
       count(*) FILTER (NOT is_late AND message_id > first_pass_id) AS waited_messages
FROM judged GROUP BY window_end, closing_message_id, slowest_partition
"""
