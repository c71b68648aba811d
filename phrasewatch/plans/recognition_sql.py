"""DuckDB reference queries for the plans in `recognition`. They count every pattern, without pruning."""

from phrasewatch.plans.inputs_sql import (
    ACTIVE_CTE,
    RANKING_ORDER_BY,
    FILE_LINES_CTE,
    LINES_CTE,
    top_patterns_cte,
    counts,
    runs,
)

_MINUTE_COUNTS_CTE = f"{LINES_CTE}, {counts('lines', 'window_end')}"
_TOPIC_COUNTS_CTE = f"{LINES_CTE}, topic AS (SELECT 0 AS whole, log FROM lines), {counts('topic', 'whole')}"

TOP_PER_MINUTE = f"""
WITH {_MINUTE_COUNTS_CTE}, {top_patterns_cte("window_end", 300, 20)}
SELECT window_end, pattern, occurrence, score FROM best
"""

TOP_PER_SLIDING_WINDOW = f"""
WITH {_MINUTE_COUNTS_CTE},
sliding AS (
    SELECT window_end + to_minutes(step) AS window_end, pattern, sum(occurrence)::BIGINT AS occurrence,
           sum(score) AS score
    FROM counts, range(5) AS steps(step) GROUP BY 1, 2
),
{top_patterns_cte("window_end", 300, 20, "sliding")}
SELECT window_end, pattern, occurrence, score FROM best
"""

FIRST_APPEARANCES = f"""
WITH {_MINUTE_COUNTS_CTE},
firsts AS (
    SELECT pattern, window_end AS first_window_end, occurrence, score FROM counts WHERE occurrence >= 300
    QUALIFY row_number() OVER (PARTITION BY pattern ORDER BY window_end) = 1
)
SELECT * FROM firsts WHERE NOT EXISTS (
    FROM ranked_patterns AS ranked WHERE ranked.pattern = firsts.pattern AND window_end::TIMESTAMP < first_window_end
)
"""

BACKFILLED_RANKING = f"""
WITH {_MINUTE_COUNTS_CTE}, {top_patterns_cte("window_end", 300, 20)}
SELECT window_end, pattern, occurrence, score, 'recomputed' AS origin FROM best
UNION ALL
SELECT window_end::TIMESTAMP, pattern, occurrence, score, 'stored' FROM ranked_patterns
WHERE window_end::TIMESTAMP NOT IN (SELECT window_end FROM lines)
"""

TOP_WITHOUT_LATE_LINES = f"""
WITH {LINES_CTE},
flagged AS (
    SELECT window_end, log, coalesce(max(record_time::TIMESTAMP) OVER (
               PARTITION BY partition_no ORDER BY offset_no RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) >= window_end + INTERVAL 5 SECOND, false) AS late
    FROM decoded
),
{runs("flagged", "window_end, late")},
counts AS (
    SELECT window_end, pattern, count(*) FILTER (NOT late) AS occurrence, occurrence * pow(2, words) AS score,
           count(*) FILTER (late) AS late_occurrence
    FROM runs GROUP BY window_end, pattern, words
),
{top_patterns_cte("window_end", 300, 20)}
SELECT * EXCLUDE (place) FROM best
"""

TOP_PER_PROFILE = rf"""
WITH {_MINUTE_COUNTS_CTE},
assigned AS (
    SELECT profile_name,
           regexp_extract_all(settings_text, '(?m)^[ \t]*patternMinOccurrence[ \t]*=[ \t]*(.*?)[ \t\r]*$', 1)[-1]
               AS least,
           regexp_extract_all(settings_text, '(?m)^[ \t]*topKnum[ \t]*=[ \t]*(.*?)[ \t\r]*$', 1)[-1] AS most
    FROM job_settings
),
valid AS MATERIALIZED (
    SELECT profile_name, try_cast(least AS INT) AS min_occurrence, try_cast(most AS INT) AS top_k FROM assigned
    WHERE regexp_full_match(least || ' ' || most, '[0-9]{{1,9}} [0-9]{{1,9}}') AND min_occurrence > 0 AND top_k > 0
)
SELECT profile_name, window_end, pattern, occurrence, score,
       (row_number() OVER (PARTITION BY profile_name, window_end ORDER BY {RANKING_ORDER_BY}))::INT AS place
FROM counts JOIN valid ON occurrence >= min_occurrence QUALIFY place <= top_k
"""

WORD_POSITIONS = f"""
WITH {LINES_CTE},
split AS (SELECT message_id, length(log) AS chars, string_split(log, ' ') AS parts FROM lines),
pieces AS (SELECT message_id, chars, generate_subscripts(parts, 1) AS piece_no, unnest(parts) AS word FROM split),
placed AS (
    SELECT *, sum(length(word) + 1) OVER (PARTITION BY message_id ORDER BY piece_no) - length(word) AS start FROM pieces
)
SELECT message_id, (row_number() OVER (PARTITION BY message_id ORDER BY piece_no))::INT AS word_no, word,
       start::INT AS start_char, (chars - start + 1)::INT AS suffix_chars
FROM placed WHERE word <> ''
"""

FREQUENT_PER_MINUTE = (
    f"WITH {_MINUTE_COUNTS_CTE} SELECT * FROM counts WHERE occurrence >= 300"
)

LENGTH_PROFILE = f"""
WITH {_MINUTE_COUNTS_CTE}
SELECT window_end, words, sum(occurrence)::BIGINT AS positions, count(*) AS distinct_patterns,
       count(*) FILTER (occurrence >= 300) AS frequent_patterns, max(occurrence) AS top_occurrence
FROM counts GROUP BY window_end, words
"""

THRESHOLD_SWEEP = f"""
WITH {_MINUTE_COUNTS_CTE},
frequent AS (
    SELECT *, count(pattern) OVER (PARTITION BY min_occurrence, window_end) AS in_minute
    FROM (VALUES (30), (100), (300), (1000), (3000)) AS thresholds(min_occurrence)
    LEFT JOIN counts ON occurrence >= min_occurrence
)
SELECT min_occurrence, count(pattern) AS frequent_pairs, count(DISTINCT pattern) AS distinct_patterns,
       count(DISTINCT window_end) AS minutes_with_any,
       count(DISTINCT window_end) FILTER (in_minute >= 20) AS minutes_filled, coalesce(max(words), 0) AS max_words
FROM frequent GROUP BY min_occurrence
"""

BEST_EXTENSIONS = f"""
WITH {_MINUTE_COUNTS_CTE},
grown AS (
    SELECT window_end, regexp_replace(pattern, ' +[^ ]+$', '') AS stem, count(*) AS extensions,
           first(pattern ORDER BY occurrence DESC, pattern) AS best_extension, max(occurrence) AS best_count
    FROM counts WHERE words > 1 GROUP BY window_end, stem
)
SELECT counts.window_end, pattern, occurrence, coalesce(extensions, 0) AS extensions, best_extension,
       coalesce(best_count, 0) AS best_occurrence, 2 * best_occurrence >= occurrence AS keeps_score
FROM counts LEFT JOIN grown ON grown.window_end = counts.window_end AND stem = pattern
WHERE occurrence >= 300 AND words <= 9
"""

TOP_CLOSED_PER_MINUTE = f"""
WITH {_MINUTE_COUNTS_CTE},
parts AS (
    SELECT window_end, occurrence,
           unnest([regexp_replace(pattern, ' +[^ ]+$', ''), regexp_replace(pattern, '^[^ ]+ +', '')]) AS pattern
    FROM counts WHERE words > 1 AND occurrence >= 300
),
closed AS (FROM counts ANTI JOIN parts USING (window_end, pattern, occurrence)),
{top_patterns_cte("window_end", 300, 20, "closed")}
SELECT window_end, pattern, occurrence, score, place FROM best
"""

LONGEST_RUNS = f"""
WITH RECURSIVE {LINES_CTE},
spaced AS (SELECT message_id, window_end, regexp_extract_all(log, '[^ ]+ *') AS tokens FROM lines),
placed AS MATERIALIZED (
    SELECT message_id, window_end, generate_subscripts(tokens, 1) AS place, unnest(tokens) AS token FROM spaced
),
growing AS (
    SELECT message_id, window_end, place, '' AS text, 0 AS words, 0::BIGINT AS occurrence FROM placed
    UNION ALL
    SELECT message_id, window_end, place + 1, text || token, words + 1,
           count(*) OVER (PARTITION BY window_end, rtrim(text || token, ' ')) AS grown
    FROM growing JOIN placed USING (message_id, window_end, place) QUALIFY grown >= 300
),
frequent AS MATERIALIZED (
    SELECT DISTINCT window_end, rtrim(text, ' ') AS pattern, words, occurrence FROM growing WHERE words > 0
),
parts AS (
    SELECT window_end,
           unnest([regexp_replace(pattern, ' +[^ ]+$', ''), regexp_replace(pattern, '^[^ ]+ +', '')]) AS pattern
    FROM frequent WHERE words > 1
)
SELECT * FROM frequent ANTI JOIN parts USING (window_end, pattern)
"""

FAMILIES = f"""
WITH RECURSIVE {_TOPIC_COUNTS_CTE},
members AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY {RANKING_ORDER_BY}) AS id FROM counts WHERE words >= 4 AND occurrence >= 300
),
parts AS (
    SELECT id AS longer,
           unnest([regexp_replace(pattern, ' +[^ ]+$', ''), regexp_replace(pattern, '^[^ ]+ +', '')]) AS pattern
    FROM members
),
links AS MATERIALIZED (
    SELECT unnest([id, longer]) AS id, unnest([longer, id]) AS other FROM parts JOIN members USING (pattern)
),
reached AS (
    SELECT id AS head, id FROM members
    UNION
    SELECT head, other FROM reached JOIN links USING (id) WHERE head < other
),
heads AS (SELECT id, min(head) AS head FROM reached GROUP BY id)
SELECT members.pattern, members.occurrence, chief.pattern AS family_head,
       count(*) OVER (PARTITION BY head) AS family_size
FROM members JOIN heads USING (id) JOIN members AS chief ON chief.id = head
"""

TOP_MASKED_PER_MINUTE = f"""
WITH {LINES_CTE},
masked AS (
    SELECT window_end, array_to_string(
               [if(regexp_matches(word, '[0-9]'), '<*>', word) FOR word IN regexp_extract_all(log, '[^ ]+')], ' '
           ) AS log
    FROM lines
),
{counts("masked", "window_end")},
telling AS (FROM counts WHERE NOT regexp_full_match(pattern, '<[*]>( <[*]>)*')),
{top_patterns_cte("window_end", 300, 20, "telling")}
SELECT window_end, pattern, occurrence, score FROM best
"""

RISING_PER_MINUTE = f"""
WITH {_MINUTE_COUNTS_CTE},
earlier AS (SELECT window_end + INTERVAL 1 MINUTE AS window_end, pattern, occurrence AS previous FROM counts),
compared AS (
    SELECT window_end, pattern, occurrence, coalesce(previous, 0) AS previous_occurrence,
           (occurrence - previous_occurrence) * pow(2, words) AS gain_score
    FROM counts LEFT JOIN earlier USING (window_end, pattern)
)
SELECT * FROM compared WHERE occurrence >= 300 AND occurrence >= 3 * previous_occurrence
QUALIFY row_number() OVER (PARTITION BY window_end ORDER BY gain_score DESC, occurrence DESC, pattern) <= 20
"""

TOP_OVERALL = f"""
WITH {LINES_CTE}, {runs("lines", "message_id, source_name")},
counts AS (
    SELECT 0 AS whole, pattern, count(*) AS occurrence, count(*) * pow(2, words) AS score,
           count(DISTINCT message_id) AS line_count, count(DISTINCT source_name) AS sources
    FROM runs GROUP BY pattern, words
),
{top_patterns_cte("whole", 300, 100)}
SELECT pattern, place, occurrence, score, line_count, sources FROM best
"""

TOP_PER_SOURCE = f"""
WITH {LINES_CTE},
named AS (SELECT coalesce(source_name, '(unknown)') AS source_name, log FROM lines),
{counts("named", "source_name")}, {top_patterns_cte("source_name", 30, 10)}
SELECT source_name, pattern, place, occurrence, score FROM best
"""

TOP_PER_FILE = f"""
WITH {FILE_LINES_CTE}, {counts("file_lines", "file_id")}, {top_patterns_cte("file_id", 10, 5)}
SELECT file_id, pattern, place, occurrence, score FROM best
"""

SOURCE_SIGNATURES = f"""
WITH {LINES_CTE}, hosted AS (FROM lines WHERE source_name IS NOT NULL), {runs("hosted", "message_id, source_name")},
counts AS (SELECT source_name, pattern, words, count(DISTINCT message_id) AS source_lines FROM runs GROUP BY 1, 2, 3),
totals AS (SELECT *, (sum(source_lines) OVER (PARTITION BY pattern))::BIGINT AS all_lines FROM counts)
SELECT source_name, pattern,
       (row_number() OVER (
           PARTITION BY source_name ORDER BY source_lines / all_lines DESC, source_lines DESC, words DESC, pattern
       ))::INT AS place,
       source_lines, all_lines, source_lines / all_lines AS source_share
FROM totals WHERE source_lines >= 30 QUALIFY place <= 5
"""

TOP_OF_UNMATCHED_LINES = f"""
WITH {LINES_CTE}, {ACTIVE_CTE},
unmatched AS (SELECT 0 AS whole, log FROM lines WHERE NOT EXISTS (FROM active WHERE contains(log, pattern))),
{counts("unmatched", "whole")}, {top_patterns_cte("whole", 300, 50)}
SELECT pattern, place, occurrence, score FROM best
"""

HEAVY_HITTERS_PER_LENGTH = f"""
WITH {_TOPIC_COUNTS_CTE}
SELECT pattern, words, (sum(occurrence) OVER (PARTITION BY words))::BIGINT AS positions,
       occurrence AS estimated_occurrence
FROM counts QUALIFY 200 * occurrence >= positions
"""

DISTINCT_PER_MINUTE = f"""
WITH {_MINUTE_COUNTS_CTE},
dated AS (SELECT *, window_end = min(window_end) OVER (PARTITION BY pattern) AS is_new FROM counts)
SELECT window_end, sum(occurrence)::BIGINT AS positions, count(*) AS distinct_in_window,
       (sum(count(*) FILTER (is_new)) OVER (ORDER BY window_end))::BIGINT AS distinct_so_far
FROM dated GROUP BY window_end
"""
