"""Tests for splitting files into lines and for payload encoding and decoding. The malformed payloads are synthetic."""

import json
import math
from datetime import UTC, datetime, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from phrasewatch.functions.payloads import encode_payload, extract_simple_log
from phrasewatch.functions.text import WHITESPACE
from phrasewatch.operators.messages import (
    decode_entries,
    decode_lines,
    file_lines,
    extract_log_lines,
)
from tests.support import EPOCH, BASE_TIME, make_df, rows

DECODE_CASES = [
    ('{"timestamp": 12.5, "log": " a "}', "ok", " a ", 12.5),
    ('{"timestamp":12.5,"log":"say \\"a\\""}', "ok", 'say "a"', 12.5),
    ('{"timestamp": 12.5, "log": "ends in \\\\"}', "ok", "ends in \\", 12.5),
    ('{"timestamp": 12.5, "log": ""}', "ok", "", 12.5),
    (
        ' {"log": "\\u00e9\\n", "more": {"log": 1}, "timestamp": 1e3}\n',
        "ok",
        "é\n",
        1000.0,
    ),
    ('{"timestamp": "12.5", "log": 5}', "ok", "5", 12.5),
    ('{"timestamp": "12d", "log": true}', "ok", "true", 0.0),
    ('{"timestamp": "NaN", "log": "[1]"}', "ok", "[1]", 0.0),
    ('{"timestamp": [3], "log": "{}"}', "ok", "{}", 0.0),
    ('{"timestamp": 1.5, "log": "a", "log": "b"}', "ok", "b", 1.5),
    ('{"timestamp": 1.5, "log": [1], "log": "[2]", "timestamp": 2}', "ok", "[2]", 2.0),
    ('{"timestamp": 1.5, "log": "a", "log": null}', "no_log", None, None),
    ('{"timestamp": 1.5, "log": [1]}', "no_log", None, None),
    ('{"timestamp": 1.5, "log": {"a": 1, "a": 2}}', "no_log", None, None),
    ('{"timestamp": 1.5, "Log": "a"}', "no_log", None, None),
    ("{}", "no_log", None, None),
    ('{"log": "a"}', "no_timestamp", "a", None),
    ('{"timestamp": null, "log": "a"}', "no_timestamp", "a", None),
    ('{"timestamp": -0.0001, "log": "a"}', "bad_time", "a", -0.0001),
    ('{"timestamp": 253402300800.0, "log": "a"}', "bad_time", "a", 253402300800.0),
    ('{"timestamp": 1e999, "log": "a"}', "bad_time", "a", math.inf),
    ('{"timestamp": 1.5, "log": "a"} junk', "not_object", None, None),
    ('{"timestamp": 1.5, "log": "a"}, {"bytes": "47"}]', "not_object", None, None),
    ('{"timestamp": 1.5, "log": "a\\"}', "not_object", None, None),
    ('{"timestamp": 1.5, "log": "a"b"}', "not_object", None, None),
    ('{"timestamp": 1.5, "log": "raw\ttab"}', "not_object", None, None),
    ('{"timestamp": 01.5, "log": "a"}', "not_object", None, None),
    ('{"timestamp": NaN, "log": "a"}', "not_object", None, None),
    ("{'log': 'a'}", "not_object", None, None),
    ('[{"timestamp": 1.5, "log": "a"}]', "not_object", None, None),
    ("null", "not_object", None, None),
    ('""', "not_object", None, None),
    ("", "not_object", None, None),
    (None, "not_object", None, None),
]


def make_messages_df(spark, payloads):
    return make_df(spark, "message_id bigint, payload string", enumerate(payloads))


def generate_random_texts(alphabet, count=600):
    rng = Random(1)
    return ["".join(rng.choices(alphabet, k=rng.randrange(9))) for _ in range(count)]


def test_decode_entries_assigns_first_applicable_status(spark):
    entries_df = decode_entries(
        make_messages_df(spark, [case[0] for case in DECODE_CASES])
    )

    assert [
        row[1:]
        for row in rows(
            entries_df, "message_id", "payload", "status", "log", "payload_seconds"
        )
    ] == DECODE_CASES


def test_decode_lines_does_not_require_timestamp(spark):
    messages_df = make_messages_df(spark, [case[0] for case in DECODE_CASES])

    expected_statuses = [
        status if log is None else "ok" for _, status, log, _ in DECODE_CASES
    ]
    expected_lines = [
        (message_id, case[2])
        for message_id, case in enumerate(DECODE_CASES)
        if case[2] is not None
    ]
    assert rows(decode_lines(messages_df), "message_id", "status") == list(
        enumerate(expected_statuses)
    )
    assert rows(extract_log_lines(messages_df)) == expected_lines


@pytest.mark.parametrize(
    ("seconds", "time"),
    [
        ("10.1239", EPOCH + timedelta(milliseconds=10_123)),
        ("1.005", EPOCH + timedelta(milliseconds=1_004)),
        ("253402300799.5", datetime(9999, 12, 31, 23, 59, 59, 500_000, UTC)),
    ],
)
def test_payload_time_is_truncated_to_milliseconds_using_double_arithmetic(
    spark, seconds, time
):
    entries_df = decode_entries(
        make_messages_df(spark, [f'{{"timestamp": {seconds}, "log": "a"}}'])
    )

    assert rows(entries_df, "payload_time") == [(time,)]


def test_fast_path_for_simple_payloads_matches_json_parser(spark):
    alphabet = [
        '"',
        "\\",
        '\\"',
        "a",
        " ",
        "}",
        ",",
        "\t",
        "n",
        "é",
        " ",
        "\U0001f600",
        "$1",
    ]
    payloads = [
        f'{{"timestamp": 1.5, "log": "{text}"}}'
        for text in generate_random_texts(alphabet)
    ]

    def parse_log(payload):
        try:
            return json.loads(payload)["log"]
        except ValueError:
            return None

    decoded_df = decode_lines(make_messages_df(spark, payloads))
    assert rows(decoded_df, "message_id", "log") == list(
        enumerate(map(parse_log, payloads))
    )
    assert decoded_df.filter(extract_simple_log(F.col("payload")) != "").count() > 50


def test_encode_decode_round_trip_preserves_lines(spark):
    logs = [*generate_random_texts('"\\\x00\n []{}aé\U0001f600'), '" ' * 100_000]
    lines_df = make_df(spark, "message_id bigint, log string", enumerate(logs))

    messages_df = lines_df.select(
        "message_id", encode_payload(F.col("log"), F.lit(BASE_TIME)).alias("payload")
    )

    decoded = rows(decode_entries(messages_df), "message_id", "log", "payload_time")
    assert decoded == [
        (message_id, log, BASE_TIME) for message_id, log in enumerate(logs)
    ]


def test_file_lines_matches_python_splitlines_and_strip(spark):
    bodies = generate_random_texts([*WHITESPACE, "\r\n", "\n", "​", "﻿", *"abcdefgh"])
    files_df = make_df(spark, "file_id bigint, body string", enumerate([*bodies, None]))

    assert rows(file_lines(files_df)) == [
        (file_id, line_no, line.strip())
        for file_id, body in enumerate(bodies)
        for line_no, line in enumerate(body.splitlines(), 1)
    ]
