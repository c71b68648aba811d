"""DuckDB reference queries for the plans in `rankings`."""

from phrasewatch.plans.inputs_sql import top_patterns_cte, timeline_cte

_WORD_COUNT_EXPR = "len(regexp_extract_all(pattern, '[^ ]+'))"

ACTIVE_TIMELINE = f"WITH {timeline_cte('ranked_patterns')} SELECT * FROM timeline"

WINDOW_AUDIT = f"""
WITH judged AS (
    SELECT *, coalesce(pattern <> '' AND occurrence IS NOT NULL AND score IS NOT NULL, false) AS complete
    FROM ranked_patterns
)
SELECT window_end::TIMESTAMP AS window_end, count(*) AS stored_rows, count(*) FILTER (NOT complete) AS incomplete_rows,
       count(*) FILTER (complete) - count(DISTINCT pattern) FILTER (complete) AS repeated_rows,
       count(*) FILTER (complete AND occurrence < 300) AS below_minimum,
       count(*) FILTER (complete AND score <> occurrence * pow(2, {_WORD_COUNT_EXPR})) AS wrong_score,
       stored_rows <= 20 AND incomplete_rows + repeated_rows + below_minimum + wrong_score = 0 AS is_sound
FROM judged GROUP BY 1
"""

COMPACTED_RANKING = f"""
WITH counts AS (
    SELECT window_end::TIMESTAMP AS window_end, pattern, max(occurrence)::BIGINT AS occurrence,
           max(occurrence) * pow(2, {_WORD_COUNT_EXPR}) AS score
    FROM ranked_patterns WHERE trim(pattern, ' ') <> '' GROUP BY 1, 2
),
{top_patterns_cte("window_end", 300, 20)}
SELECT * FROM best
"""

LIFETIMES = """
WITH windows AS (
    SELECT pattern, window_end::TIMESTAMP AS window_end, max(occurrence) AS occurrence
    FROM ranked_patterns WHERE pattern <> '' GROUP BY 1, 2
),
marked AS (
    SELECT *, (window_end - lag(window_end) OVER (PARTITION BY pattern ORDER BY window_end))
              IS DISTINCT FROM INTERVAL 60 SECOND AS starts
    FROM windows
),
numbered AS (SELECT *, sum(starts::INT) OVER (PARTITION BY pattern ORDER BY window_end) AS stretch FROM marked)
SELECT pattern, min(window_end) AS first_window_end, max(window_end) AS last_window_end, count(*) AS window_count,
       max(occurrence)::BIGINT AS peak_occurrence
FROM numbered GROUP BY pattern, stretch
"""

CHURN = """
WITH windows AS (
    SELECT window_end::TIMESTAMP AS window_end, list_sort(list(DISTINCT pattern)) AS newer
    FROM ranked_patterns WHERE pattern <> '' GROUP BY 1
),
paired AS (
    SELECT *, lag(window_end) OVER (ORDER BY window_end) AS previous_window_end,
           lag(newer) OVER (ORDER BY window_end) AS older
    FROM windows
)
SELECT window_end, previous_window_end,
       [pattern FOR pattern IN newer IF NOT list_contains(older, pattern)] AS entered,
       [pattern FOR pattern IN older IF NOT list_contains(newer, pattern)] AS departed,
       len(list_intersect(newer, older)) AS stayed,
       len(list_intersect(newer, older)) / len(list_distinct(newer || older)) AS overlap
FROM paired WHERE previous_window_end IS NOT NULL
"""
