"""Reference DuckDB SQL for the expected results of the plans in `charts`."""

from phrasewatch.plans.inputs_sql import period_sums_cte

_MATCHES_CTE = """
matches AS (
    SELECT match_id, match_time::TIMESTAMP AS match_time, pattern, occurrence
    FROM pattern_matches WHERE pattern IS NOT NULL AND occurrence IS NOT NULL
)"""
_RAW_SECONDS_CTE = period_sums_cte("raw", "pattern_matches", "match_time", "second")
_RAW_MINUTES_CTE = period_sums_cte("raw", "pattern_matches", "match_time", "minute")
_ROLLUP_SECONDS_CTE = period_sums_cte(
    "seconds", "pattern_rollups", "rollup_time", "second"
)
_ROLLUP_MINUTES_CTE = period_sums_cte(
    "minutes", "pattern_rollups", "rollup_time", "minute"
)
_ROLLUP_HOURS_CTE = period_sums_cte("hours", "pattern_rollups", "rollup_time", "hour")

DELTA_TOTALS = f"""
WITH {_MATCHES_CTE}
SELECT viewer_id, pattern, sum(occurrence)::BIGINT AS occurrence, max(match_id) AS max_id,
       max(max(match_id)) OVER (PARTITION BY viewer_id) AS next_cursor
FROM viewer_cursors JOIN matches
  ON match_id > coalesce(last_id, -1) AND match_time > polled_at::TIMESTAMP - INTERVAL 5 MINUTE
GROUP BY viewer_id, pattern
"""

FEED_COUNTS = f"""
WITH {_MATCHES_CTE}
SELECT time_bucket(INTERVAL 100 MILLISECOND, match_time) AS window_start, pattern, sum(occurrence)::BIGINT AS occurrence
FROM matches GROUP BY window_start, pattern
"""

PATTERN_TOTALS = f"""
WITH {_MATCHES_CTE}
SELECT pattern, sum(occurrence)::BIGINT AS occurrence, min(match_time) AS first_seen, max(match_time) AS last_seen,
       max(match_id) AS max_id
FROM matches GROUP BY pattern
"""

BURSTS = f"""
WITH {_MATCHES_CTE},
marked AS (
    SELECT *,
           match_time > lag(match_time) OVER (PARTITION BY pattern ORDER BY match_time) + INTERVAL 10 SECOND AS starts
    FROM matches
),
numbered AS (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY pattern ORDER BY match_time) AS burst FROM marked)
SELECT pattern, min(match_time) AS burst_start, max(match_time) AS burst_end, sum(occurrence)::BIGINT AS occurrence
FROM numbered GROUP BY pattern, burst
"""

MERGED_ROLLUPS = f"""
WITH {_RAW_SECONDS_CTE}, {_ROLLUP_SECONDS_CTE}
SELECT period AS second_start, pattern, coalesce(raw.occurrence, seconds.occurrence) AS occurrence,
       CASE WHEN raw.occurrence IS NULL THEN 'kept' WHEN seconds.occurrence IS NULL THEN 'inserted'
            ELSE 'replaced' END AS origin
FROM raw FULL JOIN seconds USING (period, pattern)
"""

RETENTION_SUMMARY = """
WITH judged AS (SELECT *, match_time::TIMESTAMP <= TIMESTAMP '2025-03-10 23:58:00' AS is_old FROM pattern_matches)
SELECT coalesce(pattern, '') AS pattern,
       count(*) FILTER (is_old) AS archived_rows,
       coalesce(sum(occurrence) FILTER (is_old), 0)::BIGINT AS archived_occurrence,
       count(*) FILTER (NOT is_old) AS kept_rows,
       coalesce(sum(occurrence) FILTER (NOT is_old), 0)::BIGINT AS kept_occurrence
FROM judged GROUP BY 1
"""

TIERS = f"""
WITH {_ROLLUP_SECONDS_CTE}
SELECT grain, date_trunc(grain, period) AS period_start, pattern, sum(occurrence)::BIGINT AS occurrence,
       count(*) AS active_seconds, max(occurrence) AS peak_per_second
FROM seconds, (VALUES ('minute'), ('hour'), ('day')) AS grains(grain) GROUP BY grain, period_start, pattern
"""

RECONCILIATION = f"""
WITH {_RAW_MINUTES_CTE}, {_ROLLUP_MINUTES_CTE}
SELECT period AS minute_start, pattern, coalesce(raw.occurrence, 0) AS raw_occurrence,
       coalesce(minutes.occurrence, 0) AS rollup_occurrence, rollup_occurrence - raw_occurrence AS difference,
       CASE WHEN minutes.occurrence IS NULL THEN 'raw_only' WHEN raw.occurrence IS NULL THEN 'rollup_only'
            WHEN difference = 0 THEN 'equal' ELSE 'differs' END AS status
FROM raw FULL JOIN minutes USING (period, pattern)
WHERE period IN (SELECT period FROM raw INTERSECT SELECT period FROM minutes)
"""

MINUTE_CHART = f"""
WITH {_ROLLUP_MINUTES_CTE},
axis AS (SELECT TIMESTAMP '2025-03-10 23:00:00' + to_minutes(step) AS period FROM range(60) AS steps(step)),
busiest AS (
    SELECT pattern, (row_number() OVER (ORDER BY sum(occurrence) DESC, pattern))::INT AS place
    FROM minutes JOIN axis USING (period) GROUP BY pattern QUALIFY place <= 10
),
filled AS (
    SELECT pattern, period AS minute_start, place, coalesce(occurrence, 0) AS occurrence
    FROM (FROM busiest, axis) LEFT JOIN minutes USING (pattern, period)
)
SELECT *, (sum(occurrence) OVER (PARTITION BY pattern ORDER BY minute_start))::BIGINT AS running_total FROM filled
"""

HOURLY_LEADERS = f"""
WITH {_ROLLUP_HOURS_CTE},
earlier AS (SELECT period + INTERVAL 1 HOUR AS period, pattern, occurrence AS previous FROM hours)
SELECT period AS hour_start, pattern,
       (row_number() OVER (PARTITION BY period ORDER BY occurrence DESC, pattern))::INT AS place, occurrence,
       occurrence / nullif(sum(occurrence) OVER (PARTITION BY period), 0) AS hour_share,
       coalesce(previous, 0) AS previous_occurrence
FROM hours LEFT JOIN earlier USING (period, pattern) QUALIFY place <= 10
"""

TRAILING_TOTALS = f"""
WITH {_RAW_SECONDS_CTE}
SELECT pattern, period AS second_start, occurrence,
       (sum(occurrence) OVER (
           PARTITION BY pattern ORDER BY period RANGE BETWEEN INTERVAL 299 SECOND PRECEDING AND CURRENT ROW
       ))::BIGINT AS trailing_occurrence
FROM raw
"""

RATE_PERCENTILES = f"""
WITH {_ROLLUP_SECONDS_CTE},
sorted AS (SELECT pattern, count(*) AS n, list_sort(list(occurrence)) AS totals FROM seconds GROUP BY pattern)
SELECT pattern, n AS active_seconds, totals[(50 * n + 99) // 100] AS p50, totals[(95 * n + 99) // 100] AS p95,
       totals[(99 * n + 99) // 100] AS p99, totals[n] AS peak_per_second
FROM sorted
"""

SPIKES = f"""
WITH {_ROLLUP_MINUTES_CTE},
baselines AS (
    SELECT *, coalesce(sum(occurrence) OVER half_hour, 0) AS total,
           coalesce(sum(occurrence::HUGEINT * occurrence) OVER half_hour, 0) AS squares
    FROM minutes
    WINDOW half_hour AS (
        PARTITION BY pattern ORDER BY period RANGE BETWEEN INTERVAL 30 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING
    )
)
SELECT pattern, period AS minute_start, occurrence, total / 30 AS baseline_mean,
       sqrt(30 * squares - total * total) / 30 AS baseline_deviation,
       (30 * occurrence - total) / greatest(sqrt(30 * squares - total * total), 30) AS z_score
FROM baselines WHERE occurrence >= 50 AND z_score > 4
"""

SILENCES = """
WITH times AS (
    SELECT DISTINCT pattern, rollup_time::TIMESTAMP AS silent_from FROM pattern_rollups
    WHERE pattern IS NOT NULL AND occurrence IS NOT NULL AND epoch_us(rollup_time) > 0
),
spells AS (
    SELECT *, lead(silent_from) OVER (PARTITION BY pattern ORDER BY silent_from) AS resumes,
           coalesce(resumes, max(silent_from) OVER ()) AS silent_until
    FROM times
)
SELECT pattern, silent_from, silent_until, (epoch_us(silent_until) - epoch_us(silent_from)) / 1e6 AS silent_seconds,
       resumes IS NULL AS ongoing
FROM spells WHERE silent_seconds > 600
"""

CORRELATIONS = f"""
WITH {_ROLLUP_MINUTES_CTE},
axis AS (SELECT count(DISTINCT period)::HUGEINT AS n FROM minutes),
moments AS (
    SELECT pattern, n, sum(occurrence) AS total, n * sum(occurrence::HUGEINT * occurrence) - total * total AS spread
    FROM minutes, axis GROUP BY pattern, n HAVING spread > 0
),
products AS (
    SELECT a.pattern AS pattern_a, b.pattern AS pattern_b, count(*) AS shared_minutes,
           sum(a.occurrence::HUGEINT * b.occurrence) AS product
    FROM minutes AS a JOIN minutes AS b ON a.period = b.period AND a.pattern < b.pattern GROUP BY 1, 2
)
SELECT pattern_a, pattern_b, (a.n * product - a.total * b.total) / sqrt(a.spread::DOUBLE * b.spread) AS correlation,
       shared_minutes
FROM products JOIN moments AS a ON a.pattern = pattern_a JOIN moments AS b ON b.pattern = pattern_b
WHERE shared_minutes >= 10 AND correlation >= 0.5
"""
