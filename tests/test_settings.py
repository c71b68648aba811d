from pathlib import Path

import pytest

from phrasewatch.jobs.backfill import compare_profiles
from phrasewatch.settings import (
    MATCHER_SETTINGS,
    RECOGNIZER_SETTINGS,
    Settings,
    SettingsError,
)
from tests.support import make_df, make_message_rows, rows


def test_parser_uses_last_value_and_ignores_comments_and_section_headers():
    text = "[section]\r\ntopKnum=5\r\n  topKnum =  7 \r\n# topKnum = 9\nunknown = 1\ndburl = jdbc:x?a=b\nuser =\n"

    assert Settings.from_text(text) == Settings(top_k=7, jdbc_url="jdbc:x?a=b")


@pytest.mark.parametrize(
    "value", ["0", "-1", "+5", "1.5", "many", "", "1000000000", "٥"]
)
def test_numeric_setting_must_be_positive_integer(value):
    with pytest.raises(SettingsError, match="patternBatchSize must be"):
        Settings.from_text(f"patternBatchSize = {value}")


def test_all_validation_errors_are_reported_together():
    with pytest.raises(
        SettingsError, match="topKnum is missing; patternMinOccurrence must be"
    ):
        Settings.from_text(
            "topknum = 20\npatternMinOccurrence = 0", required=RECOGNIZER_SETTINGS
        )


def test_repr_omits_password():
    # Dummy password, not a real credential.
    assert "made-up" not in repr(Settings.from_text("dbpassword = made-up"))


def test_example_file_matches_defaults():
    example_path = Path(__file__).parents[1] / "examples" / "settings.properties"

    assert (
        Settings.from_file(example_path, RECOGNIZER_SETTINGS + MATCHER_SETTINGS)
        == Settings()
    )


def test_invalid_profiles_are_logged_with_offending_setting(spark, caplog):
    profiles_df = make_df(
        spark,
        "job_settings",
        [("wordy", "patternMinOccurrence = x\ntopKnum = 1"), ("blank", None)],
    )

    assert (
        rows(
            compare_profiles(
                make_df(spark, "log_messages", make_message_rows([(0, "a")])),
                profiles_df,
            )
        )
        == []
    )
    assert "'wordy' is invalid: patternMinOccurrence must" in caplog.text
    assert "'blank' is invalid: patternMinOccurrence and topKnum must" in caplog.text
