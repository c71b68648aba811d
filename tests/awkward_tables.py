"""Small input tables that cover edge cases. All data is synthetic, including the corrupted payloads."""

from __future__ import annotations

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from phrasewatch.sources.tables import SCHEMAS
from tests.support import EPOCH, make_arrow_table

MIDNIGHT = datetime(2025, 3, 11, tzinfo=UTC)

_COMMON_LINES = [
    "ERROR disk {n} is full on  rack {id} so writes fail",
    "  a b c d e f g h i j k l m n ",
    "tick tick tick {id} tick tick",
    'say "café" and café\tnow ok \U0001f600 ～ {n}',
]
_RARE_LINES = [
    "",
    "   ",
    "[1]",
    "{}",
    "x" * 5_000,
    "ERRORS a  b",
    "one\ntwo \\ 100%_*",
    "<*> tick <*>",
    "a b " * 200,
]
_BROKEN_PAYLOADS = [
    None,
    "",
    "plain text",
    "[]",
    "null",
    '{"log": "cut off',
    '{"log": "a"} junk',
    '{"Log": "a b"}',
]
_NON_STRING_LOGS = [None, 7, True, ["a b"], {"log": "a b"}]
_EDGE_CASE_TIMESTAMPS = [None, "unknown", "12.5", -1, 1e15, 0, True]
_PATTERNS = [
    "ERROR",
    "a b",
    "a b c",
    "tick tick",
    "on  rack",
    "café",
    "\U0001f600",
    "～",
    " a",
    "%_*",
    "never",
]
_INVALID_PATTERNS = [None, "", "  "]
_SOURCES = ["hot", "hot", "hot", "Hot", "cold", "", "(unknown)", None]
_LINE_ENDINGS = [
    "\n",
    "\n",
    "\r\n",
    "\r",
    "\x0b",
    "\x0c",
    "\x1c",
    "\x85",
    " ",
    " \x1f\n　",
]


def write_edge_case_tables(folder: Path) -> Path:
    rng = Random(7)
    messages = _make_log_messages(rng)
    tables = {
        "log_messages": messages,
        "log_files": _make_log_files(rng),
        "ranked_patterns": _make_ranked_patterns(rng),
        "pattern_matches": _make_pattern_matches(rng),
        "pattern_rollups": _make_pattern_rollups(rng),
        "alert_labels": _make_alert_labels(rng, messages),
        "pattern_lists": _make_pattern_lists(),
        "job_settings": _make_job_settings(),
        "viewer_cursors": _make_viewer_cursors(),
    }
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(SCHEMAS[name], rows), folder / f"{name}.parquet"
        )
    return folder


def _time_from_midnight(seconds: float) -> datetime:
    return MIDNIGHT + timedelta(milliseconds=round(seconds * 1000))


def _random_line(rng: Random) -> str:
    if rng.random() < 0.02:
        return rng.choice(_RARE_LINES)
    return rng.choice(_COMMON_LINES).format(
        n=rng.randrange(3), id=f"r{rng.randrange(10_000)}"
    )


def _random_payload(rng: Random, time: datetime) -> str | None:
    if rng.random() < 0.02:
        return rng.choice(_BROKEN_PAYLOADS)
    fields = [
        (
            "timestamp",
            (
                rng.choice(_EDGE_CASE_TIMESTAMPS)
                if rng.random() < 0.03
                else time.timestamp() - rng.random()
            ),
        ),
        (
            "log",
            rng.choice(_NON_STRING_LOGS) if rng.random() < 0.02 else _random_line(rng),
        ),
    ]
    if rng.random() < 0.1:
        fields = rng.sample(
            [*fields, ("extra", {"log": "inner"})], rng.choice([2, 3, 3])
        )
    return json.dumps(dict(fields), ensure_ascii=rng.random() < 0.5)


def _make_log_messages(rng: Random) -> list[tuple]:
    """Generate high-volume, low-volume and empty minutes around midnight, with out-of-order and duplicate records."""
    counts_by_minute = {-4: 100, -3: 1400, -2: 400, 0: 1400, 1: 700}
    offsets = sorted(
        60 * (minute + rng.random())
        for minute, count in counts_by_minute.items()
        for _ in range(count)
    )
    times = [
        _time_from_midnight(offset + rng.choices([0, -4, -90, 7], [94, 3, 2, 1])[0])
        for offset in offsets
    ]
    times += [
        _time_from_midnight(0),
        _time_from_midnight(60),
        _time_from_midnight(65),
        _time_from_midnight(59.999),
        EPOCH,
        EPOCH - timedelta(seconds=61),
    ]
    records = [
        (time, rng.choice(_SOURCES), _random_payload(rng, time)) for time in times
    ]
    records += rng.choices(records, k=80)
    return [
        (3 * i - 50, rng.choice([0, 0, 5]), 70 * i, *record)
        for i, record in enumerate(records)
    ]


def _make_log_files(rng: Random) -> list[tuple]:
    def make_body(line_count: int) -> str:
        return "".join(
            _random_line(rng) + rng.choice(_LINE_ENDINGS) for _ in range(line_count)
        )

    bodies = [
        None,
        "",
        "\n",
        "\r\n\r\n",
        "no ending",
        make_body(600),
        make_body(200) + "last",
        make_body(150),
        make_body(5),
    ]
    return [
        (i, f"logs/{i % 7}.log", _time_from_midnight(45 * i), text)
        for i, text in enumerate(bodies, -4)
    ]


def _make_ranked_patterns(rng: Random) -> list[tuple]:
    """Generate undersized, oversized and non-minute-aligned windows, plus one filled entirely with invalid rows."""

    def make_row(seconds: float, patterns: list) -> tuple:
        occurrence = rng.choice([None, 10, 300, 300, 900])
        return (
            _time_from_midnight(seconds),
            rng.choice(patterns),
            occurrence,
            rng.choice([None, 600.0, 1200.0, 3600.0]),
        )

    rows_per_window = {
        -90_000: 3,
        -300: 50,
        -180: 2,
        -150.5: 5,
        -120: 20,
        30: 25,
        60: 9,
        120: 12,
    }
    mixed_rows = [
        make_row(seconds, _PATTERNS + _INVALID_PATTERNS)
        for seconds, count in rows_per_window.items()
        for _ in range(count)
    ]
    return mixed_rows + [make_row(0, [None, ""]) for _ in range(41)]


def _make_pattern_matches(rng: Random) -> list[tuple]:
    times = [_time_from_midnight(rng.uniform(-700, 100)) for _ in range(900)] + [
        EPOCH,
        EPOCH,
        _time_from_midnight(-120),
        _time_from_midnight(-300),
    ]
    matches = [
        (time, _random_skewed_pattern(rng), rng.choice([1, 1, 1, 1, 0, -2, None]))
        for time in times
    ]
    matches += [
        (_time_from_midnight(seconds), "exact gaps", 1)
        for seconds in (0, 10, 20.001, 299.999, 300)
    ] + matches[:20]
    return [(2 * i - 10, *match) for i, match in enumerate(matches)]


def _make_pattern_rollups(rng: Random) -> list[tuple]:
    times = [_time_from_midnight(rng.uniform(-9_000, 200)) for _ in range(1_500)] + [
        EPOCH,
        _time_from_midnight(-3_600),
        _time_from_midnight(0),
    ]
    rollups = [
        (time, _random_skewed_pattern(rng), rng.choice([1, 2, 3, 5, 0, -4, None]))
        for time in times
    ]
    for minute in range(-100, -20):
        base_count = rng.randrange(1, 40)
        rollups += [
            (_time_from_midnight(60 * minute), "twin a", base_count),
            (
                _time_from_midnight(60 * minute + 1.5),
                "twin b",
                2 * base_count + minute % 3,
            ),
        ]
    rollups += [
        (_time_from_midnight(-1_000), "tick tick", 2_000_000),
        (_time_from_midnight(-8_000), "gone", 1),
        (_time_from_midnight(-7_400), "gone", 1),
    ]
    return rollups + rollups[:20]


def _random_skewed_pattern(rng: Random) -> str | None:
    return (
        "ERROR" if rng.random() < 1 / 3 else rng.choice(_PATTERNS + _INVALID_PATTERNS)
    )


def _make_alert_labels(rng: Random, messages: list[tuple]) -> list[tuple]:
    labels = [
        (message[0], "ERROR" in (message[-1] or ""))
        for message in rng.sample(messages, 1_500)
    ]
    return (
        labels
        + [
            (message_id, rng.choice([None, True, False]))
            for message_id, _ in labels[:60]
        ]
        + [(999_999, True)]
    )


def _make_pattern_lists() -> list[tuple]:
    edge_cases = [
        None,
        "",
        ",note",
        '""',
        '"unclosed',
        '"say ""café""",note',
        '"a b",again',
        '"a"b',
        "\\",
        " ",
    ]
    library = _PATTERNS + edge_cases + [f"rack r{i}" for i in range(200)]
    entries = [("watch", text) for text in _PATTERNS + edge_cases] + [
        ("library", text) for text in library
    ]
    return [(i, *entry) for i, entry in enumerate(entries)]


def _make_job_settings() -> list[tuple]:
    return [
        ("low", "patternMinOccurrence=25\r\n  topKnum = 9\r\ntopKnum = 3\r\n"),
        ("wide", "patternMinOccurrence = 0300\ntopKnum = 999999999"),
        ("too long", "patternMinOccurrence = 1\ntopKnum = 1000000000"),
        ("commented", "patternMinOccurrence = 1\n# topKnum = 5"),
        ("signed", "patternMinOccurrence = +5\ntopKnum = 5"),
        ("nothing", None),
    ]


def _make_viewer_cursors() -> list[tuple]:
    return [
        (1, None, _time_from_midnight(0)),
        (2, 900, _time_from_midnight(0)),
        (3, 900, _time_from_midnight(-200)),
        (4, 10**12, _time_from_midnight(0)),
        (5, -20, EPOCH),
    ]
