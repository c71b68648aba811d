"""Common table expressions (CTEs) shared by the reference DuckDB queries. They deliberately favor clarity over speed."""

from __future__ import annotations

RANKING_ORDER_BY = (
    "score DESC NULLS LAST, occurrence DESC NULLS LAST, pattern NULLS LAST"
)

DECODED_CTE = r"""
objects AS MATERIALIZED (
    SELECT *, CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS object
    FROM log_messages
),
fields AS MATERIALIZED (
    SELECT *,
           CASE WHEN json_type(object, '$.log') NOT IN ('OBJECT', 'ARRAY')
                THEN json_extract_string(object, '$.log') END AS log,
           json_extract_string(object, '$.timestamp') AS stamp
    FROM objects
),
decoded AS MATERIALIZED (
    SELECT *,
           CASE WHEN regexp_full_match(stamp, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
                THEN try_cast(stamp AS DOUBLE) END AS stated_seconds,
           CASE WHEN log IS NOT NULL AND stamp IS NOT NULL THEN coalesce(stated_seconds, 0) END AS payload_seconds,
           CASE WHEN payload_seconds >= 0 AND payload_seconds < 253402300800
                THEN epoch_ms(trunc(payload_seconds * 1000)::BIGINT) END AS payload_time,
           date_trunc('minute', record_time::TIMESTAMP) AS minute_start,
           minute_start + INTERVAL 1 MINUTE AS window_end
    FROM fields
)"""

LINES_CTE = f"{DECODED_CTE}, lines AS MATERIALIZED (SELECT * FROM decoded WHERE log IS NOT NULL)"

FILE_LINES_CTE = r"""
pieces AS (
    SELECT *, string_split_regex(body, '\r\n|[\n\x0B\f\r\x1C-\x1E\x{85}\x{2028}\x{2029}]') AS parts FROM log_files
),
numbered AS (
    SELECT file_id, modified_at, len(parts) AS last_no, generate_subscripts(parts, 1) AS line_no, unnest(parts) AS part
    FROM pieces
),
file_lines AS MATERIALIZED (
    SELECT file_id, line_no, date_trunc('minute', modified_at::TIMESTAMP) + INTERVAL 1 MINUTE AS window_end,
           regexp_replace(part, '^[\pZ\t\x1F]+|[\pZ\t\x1F]+$', '', 'g') AS log
    FROM numbered WHERE line_no < last_no OR part <> ''
)"""

ACTIVE_CTE = f"""
active AS MATERIALIZED (
    SELECT DISTINCT pattern FROM (SELECT * FROM ranked_patterns ORDER BY window_end DESC, {RANKING_ORDER_BY} LIMIT 40)
    WHERE pattern <> ''
)"""

CSV_FIELDS_CTE = """
csv_fields AS MATERIALIZED (
    SELECT *, CASE WHEN NOT starts_with(csv_row, '"') THEN split_part(csv_row, ',', 1)
                   WHEN regexp_matches(csv_row, '^"([^"]|"")*"([^"]|$)')
                   THEN replace(regexp_extract(csv_row, '^"(([^"]|"")*)"([^"]|$)', 1), '""', '"') END AS field
    FROM pattern_lists
)"""


def listed(name: str) -> str:
    """Build the `listed` CTE: the distinct patterns in a manually maintained list."""
    return f"""{CSV_FIELDS_CTE},
listed AS MATERIALIZED (SELECT DISTINCT field AS pattern FROM csv_fields WHERE list_name = '{name}' AND field <> '')"""


def runs(source: str, columns: str, max_words: int = 10) -> str:
    """Build the `runs` CTE: every word n-gram in `source`, at every position, with the given columns of its line."""
    return f"""
spaced AS (SELECT {columns}, regexp_extract_all(log, '[^ ]+ *') AS tokens FROM {source}),
ahead AS (
    SELECT {columns}, unnest([tokens[i:i + {max_words - 1}] FOR i IN range(1, len(tokens) + 1)]) AS tokens FROM spaced
),
runs AS (
    SELECT {columns}, generate_subscripts(tokens, 1)::INT AS words,
           unnest([rtrim(array_to_string(tokens[1:n], ''), ' ') FOR n IN range(1, len(tokens) + 1)]) AS pattern
    FROM ahead
)"""


def counts(source: str, by: str) -> str:
    """Build the `counts` CTE: the occurrence and score of every pattern per group, with no minimum threshold."""
    return f"""{runs(source, by)},
counts AS MATERIALIZED (
    SELECT {by}, pattern, words, count(*) AS occurrence, count(*) * pow(2, words) AS score
    FROM runs GROUP BY {by}, pattern, words
)"""


def top_patterns_cte(
    by: str, min_occurrence: int, top_k: int, source: str = "counts"
) -> str:
    """Build the `best` CTE: the `top_k` frequent patterns per group, with their rank in `place`."""
    return f"""
best AS MATERIALIZED (
    SELECT *, (row_number() OVER (PARTITION BY {by} ORDER BY {RANKING_ORDER_BY}))::INT AS place
    FROM {source} WHERE occurrence >= {min_occurrence} QUALIFY place <= {top_k}
)"""


def timeline_cte(source: str) -> str:
    """Build the `timeline` CTE: the active patterns as of each window of a ranked table."""
    return f"""
slots AS (
    SELECT as_of::TIMESTAMP AS as_of, window_end::TIMESTAMP AS window_end, pattern
    FROM (SELECT DISTINCT window_end AS as_of FROM {source}) JOIN {source} ON window_end <= as_of
    QUALIFY row_number() OVER (PARTITION BY as_of ORDER BY window_end DESC, {RANKING_ORDER_BY}) <= 40
),
timeline AS MATERIALIZED (
    SELECT as_of, pattern, max(window_end) AS ranked_at, count(*)::INT AS slots
    FROM slots WHERE pattern <> '' GROUP BY as_of, pattern
)"""


def period_sums_cte(name: str, table: str, time_column: str, unit: str) -> str:
    """Build a CTE called `name` that sums occurrences per pattern and `period` from stored matches or rollups."""
    return f"""
{name} AS MATERIALIZED (
    SELECT date_trunc('{unit}', {time_column}::TIMESTAMP)::TIMESTAMP AS period, pattern,
           sum(occurrence)::BIGINT AS occurrence
    FROM {table} WHERE pattern IS NOT NULL AND occurrence IS NOT NULL GROUP BY period, pattern
)"""
