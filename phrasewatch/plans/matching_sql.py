"""DuckDB reference queries for the plans in `matching`. They check every line against every pattern."""

from phrasewatch.plans.inputs_sql import (
    ACTIVE_CTE,
    CSV_FIELDS_CTE,
    FILE_LINES_CTE,
    LINES_CTE,
    top_patterns_cte,
    counts,
    listed,
    timeline_cte,
)

_ACTIVE_HITS_CTE = f"{LINES_CTE}, {ACTIVE_CTE}, hits AS MATERIALIZED (FROM lines JOIN active ON contains(log, pattern))"
_WATCH_HITS_CTE = f"{LINES_CTE}, {listed('watch')}, hits AS MATERIALIZED (FROM lines JOIN listed ON contains(log, pattern))"
_LEARNED_CTE = f"""{LINES_CTE}, {counts("lines", "window_end")}, {top_patterns_cte("window_end", 300, 20)},
slots AS (
    SELECT minute_start, pattern FROM (SELECT DISTINCT minute_start FROM lines) JOIN best ON window_end <= minute_start
    QUALIFY row_number() OVER (PARTITION BY minute_start ORDER BY window_end DESC, place) <= 40
)"""

RAW_MATCHES = f"""
WITH {_ACTIVE_HITS_CTE}
SELECT message_id, pattern, payload_time AS match_time, 1 AS occurrence FROM hits WHERE payload_time IS NOT NULL
"""

MATCHES_PER_SECOND = f"""
WITH {_ACTIVE_HITS_CTE}
SELECT date_trunc('second', record_time::TIMESTAMP) AS second_start, pattern,
       arg_min(payload_time, message_id) AS rollup_time, count(*) AS occurrence
FROM hits WHERE payload_time IS NOT NULL GROUP BY second_start, pattern
"""

MATCHES_OF_LEARNED_PATTERNS = f"""
WITH {_LEARNED_CTE}
SELECT minute_start, pattern, count(*) AS matched_lines
FROM lines JOIN (SELECT DISTINCT * FROM slots) USING (minute_start)
WHERE contains(log, pattern) AND payload_time IS NOT NULL GROUP BY minute_start, pattern
"""

FILE_TOTALS = f"""
WITH {FILE_LINES_CTE}, {counts("file_lines", "window_end")}, {top_patterns_cte("window_end", 30, 20)},
active AS (SELECT DISTINCT pattern FROM (FROM best ORDER BY window_end DESC, place LIMIT 40))
SELECT pattern, count(*) AS matched_lines, count(DISTINCT file_id) AS matched_files
FROM file_lines JOIN active ON contains(log, pattern) GROUP BY pattern
"""

MATCHES_AS_OF = f"""
WITH {LINES_CTE}, {timeline_cte("ranked_patterns")},
dated AS (
    FROM (SELECT message_id, record_time::TIMESTAMP AS record_time, log FROM lines)
    ASOF JOIN (SELECT DISTINCT window_end::TIMESTAMP AS as_of FROM ranked_patterns) ON record_time >= as_of
)
SELECT message_id, pattern, record_time, ranked_at FROM dated JOIN timeline USING (as_of) WHERE contains(log, pattern)
"""

VALIDATED_LIST_ROWS = f"""
WITH {CSV_FIELDS_CTE}
SELECT row_id, list_name, nullif(field, '') AS pattern,
       CASE WHEN csv_row IS NOT NULL AND field IS NULL THEN 'unclosed'
            WHEN coalesce(field, '') = '' THEN 'empty'
            WHEN row_id > min(row_id) OVER (PARTITION BY list_name, field) THEN 'repeat' ELSE 'ok' END AS status
FROM csv_fields
"""

WATCH_HITS_PER_MINUTE = f"""
WITH {_WATCH_HITS_CTE}
SELECT minute_start, pattern, count(*) AS matched_lines, min(message_id) AS first_message_id
FROM hits GROUP BY minute_start, pattern
"""

LIBRARY_USAGE = f"""
WITH {LINES_CTE}, {listed("library")},
hits AS (SELECT pattern, record_time::TIMESTAMP AS seen FROM lines JOIN listed ON contains(log, pattern))
SELECT pattern, count(seen) AS matched_lines, min(seen) AS first_seen, max(seen) AS last_seen
FROM listed LEFT JOIN hits USING (pattern) GROUP BY pattern
"""

GREEDY_COVER = f"""
WITH RECURSIVE {LINES_CTE}, {listed("library")},
matched AS MATERIALIZED (
    SELECT list(pattern) AS patterns FROM lines JOIN listed ON contains(log, pattern) GROUP BY message_id
),
picks AS (
    SELECT []::VARCHAR[] AS picked, 0::BIGINT AS new_lines, 0::BIGINT AS covered_lines
    UNION ALL
    SELECT list_append(picked, pattern), count(*), covered_lines + count(*)
    FROM (
        SELECT picked, covered_lines, unnest(patterns) AS pattern
        FROM picks JOIN matched ON NOT list_has_any(patterns, picked) WHERE len(picked) < 20
    )
    GROUP BY picked, covered_lines, pattern
    QUALIFY row_number() OVER (ORDER BY count(*) DESC, length(pattern) DESC, pattern) = 1
)
SELECT len(picked)::INT AS round_no, picked[-1] AS pattern, new_lines, covered_lines FROM picks WHERE len(picked) > 0
"""

FOLLOWERS = f"""
WITH {_WATCH_HITS_CTE},
hosted AS (FROM hits WHERE source_name IS NOT NULL),
followed AS (
    SELECT a.pattern AS first_pattern, b.pattern AS next_pattern, count(DISTINCT a.message_id) AS followed_lines
    FROM hosted AS a JOIN hosted AS b
      ON a.source_name = b.source_name AND a.pattern <> b.pattern
     AND epoch_us(b.record_time) - epoch_us(a.record_time) BETWEEN 1 AND 5000000
    GROUP BY 1, 2
)
SELECT first_pattern, next_pattern, first_lines, followed_lines, followed_lines / first_lines AS follow_share
FROM followed
JOIN (SELECT pattern AS first_pattern, count(*) AS first_lines FROM hosted GROUP BY 1) USING (first_pattern)
"""

EXACT_REACH = f"""
WITH {_WATCH_HITS_CTE}
SELECT pattern, count(*) AS matched_lines, count(DISTINCT source_name) AS sources, count(DISTINCT log) AS variants
FROM hits GROUP BY pattern
"""

COVERAGE_PER_MINUTE = f"""
WITH {_ACTIVE_HITS_CTE}
SELECT minute_start, count(*) AS line_count, count(found) AS matched_lines,
       coalesce(sum(found), 0)::BIGINT AS match_rows, matched_lines / line_count AS coverage
FROM lines LEFT JOIN (SELECT message_id, count(*) AS found FROM hits GROUP BY 1) USING (message_id)
GROUP BY minute_start
"""

LONGEST_PATTERN_PER_LINE = f"""
WITH {_ACTIVE_HITS_CTE}
SELECT message_id, first(pattern ORDER BY length(pattern) DESC, pattern) AS pattern, count(pattern)::INT AS hits
FROM lines LEFT JOIN hits USING (message_id) GROUP BY message_id
"""

LATEST_EXAMPLES = f"""
WITH {_ACTIVE_HITS_CTE}
SELECT pattern, (row_number() OVER (PARTITION BY pattern ORDER BY max(message_id) DESC))::INT AS place, log,
       count(*) AS copies, max(message_id) AS last_message_id
FROM hits GROUP BY pattern, log QUALIFY place <= 3
"""

BUSIEST_SOURCES = f"""
WITH {_ACTIVE_HITS_CTE},
hosts AS (SELECT pattern, coalesce(source_name, '(unknown)') AS host, count(*) AS matched FROM hits GROUP BY 1, 2)
SELECT pattern, (row_number() OVER (PARTITION BY pattern ORDER BY matched DESC, host))::INT AS place,
       host AS source_name, matched AS matched_lines, matched / sum(matched) OVER (PARTITION BY pattern) AS line_share,
       count(*) OVER (PARTITION BY pattern) AS sources
FROM hosts QUALIFY place <= 3
"""

COVERAGE_PER_TOP_K = f"""
WITH {LINES_CTE}, {counts("lines", "window_end")}, {top_patterns_cte("window_end", 300, 50)},
held AS (
    SELECT message_id, place FROM lines LEFT JOIN best ON lines.window_end = best.window_end AND contains(log, pattern)
)
SELECT top_k, count(DISTINCT message_id) AS line_count,
       count(DISTINCT message_id) FILTER (place <= top_k) AS matched_lines,
       count(*) FILTER (place <= top_k) AS match_rows, matched_lines / line_count AS coverage
FROM held, (VALUES (1), (5), (10), (20), (50)) AS settings(top_k) GROUP BY top_k
"""

MISSED_ONSETS = f"""
WITH {_LEARNED_CTE}
SELECT window_end, pattern, count(*) AS missed_lines, min(record_time::TIMESTAMP) AS first_missed
FROM lines JOIN best USING (window_end) ANTI JOIN slots USING (minute_start, pattern)
WHERE contains(log, pattern) GROUP BY window_end, pattern
"""

WORD_BOUNDARIES = f"""
WITH {_ACTIVE_HITS_CTE}
SELECT pattern, count(log) AS matched_lines,
       count(*) FILTER (contains(' ' || log || ' ', ' ' || pattern || ' ')) AS whole_word_lines,
       matched_lines - whole_word_lines AS inside_word_lines
FROM active LEFT JOIN hits USING (pattern) GROUP BY pattern
"""

COOCCURRENCE = f"""
WITH {_ACTIVE_HITS_CTE},
sized AS (SELECT message_id, pattern, count(*) OVER (PARTITION BY pattern) AS matched FROM hits)
SELECT a.pattern AS pattern_a, b.pattern AS pattern_b, count(*) AS both_lines, a.matched AS lines_a,
       b.matched AS lines_b, count(*) / (a.matched + b.matched - count(*)) AS jaccard
FROM sized AS a JOIN sized AS b ON a.message_id = b.message_id AND a.pattern < b.pattern
GROUP BY a.pattern, b.pattern, a.matched, b.matched
"""

ERRORS_IN_CONTEXT = f"""
WITH {LINES_CTE}
SELECT message_id, source_name, log, lag(log) OVER host AS previous_log, lead(log) OVER host AS next_log
FROM lines WHERE source_name IS NOT NULL
WINDOW host AS (PARTITION BY source_name ORDER BY record_time, message_id)
QUALIFY contains(log, 'ERROR')
"""
