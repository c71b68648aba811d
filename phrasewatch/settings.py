"""Job settings and parsing of `name = value` settings files."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass, field
from pathlib import Path

# Constants shared by all jobs, and defaults that a settings file can override.
MAX_WORDS = 10
WINDOW_SECONDS = 60
RECOGNIZER_WATERMARK_DELAY_SECONDS = 5
ROLLUP_WATERMARK_DELAY_SECONDS = 1
RELOAD_SECONDS = 15
VIEWER_HORIZON_SECONDS = 300
MIN_OCCURRENCE = 300
TOP_K = 20

# Mappings from settings file keys to `Settings` fields.
NUMERIC_SETTINGS = {
    "patternMinOccurrence": "min_occurrence",
    "topKnum": "top_k",
    "patternBatchSize": "match_batch_size",
    "grafanaBatchSize": "rollup_batch_size",
}
TEXT_SETTINGS = {
    "kafkaAddress": "kafka_servers",
    "bootstrap_servers": "kafka_servers",
    "inputTopic": "topic",
    "matcherconsumerGroup": "matcher_group",
    "recognizerconsumerGroup": "recognizer_group",
    "consumerGroup": "consumer_group",
    "startingOffsets": "starting_offsets",
    "drivername": "jdbc_class",
    "dburl": "jdbc_url",
    "url": "jdbc_url",
    "dbusername": "jdbc_user",
    "user": "jdbc_user",
    "dbpassword": "jdbc_password",
    "password": "jdbc_password",
    "bucket": "bucket",
}

RECOGNIZER_SETTINGS = ("patternMinOccurrence", "topKnum")
MATCHER_SETTINGS = ("topKnum", "patternBatchSize", "grafanaBatchSize")

WHOLE_NUMBER_REGEX = "[0-9]{1,9}"


class SettingsError(ValueError):
    """Raised when a required setting is missing or a value is invalid."""


@dataclass(frozen=True)
class Settings:
    """Job configuration. Batch sizes are in rows per database insert."""

    min_occurrence: int = MIN_OCCURRENCE
    top_k: int = TOP_K
    match_batch_size: int = 100
    rollup_batch_size: int = 10
    kafka_servers: str | None = None
    topic: str = "log-entry"
    matcher_group: str | None = None
    recognizer_group: str | None = None
    consumer_group: str | None = None
    starting_offsets: str | None = None
    jdbc_class: str | None = None
    jdbc_url: str | None = None
    jdbc_user: str | None = None
    jdbc_password: str | None = field(default=None, repr=False)
    bucket: str | None = None

    @classmethod
    def from_text(cls, text: str, required: Iterable[str] = ()) -> Settings:
        """Parse and validate settings, reporting all validation errors together. Unknown keys are ignored."""
        values = _parse_assignments(text)
        errors = [f"{name} is missing" for name in required if name not in values]
        fields: dict[str, int | str] = {
            TEXT_SETTINGS[name]: values[name]
            for name in TEXT_SETTINGS
            if values.get(name)
        }
        for name in filter(values.__contains__, NUMERIC_SETTINGS):
            if re.fullmatch(WHOLE_NUMBER_REGEX, values[name]) and int(values[name]) > 0:
                fields[NUMERIC_SETTINGS[name]] = int(values[name])
            else:
                errors.append(
                    f"{name} must be a positive whole number, not {values[name]!r}"
                )
        if errors:
            raise SettingsError("; ".join(errors))
        return cls(**fields)

    @classmethod
    def from_file(cls, path: str | Path, required: Iterable[str] = ()) -> Settings:
        """Read settings from a UTF-8 file on the submitting machine."""
        return cls.from_text(Path(path).read_text(encoding="utf-8"), required)


def _parse_assignments(text: str) -> dict[str, str]:
    """Parse `name = value` lines, keeping the last value for each name. Comments and section headers are skipped."""
    lines = (
        line.partition("=")
        for line in text.split("\n")
        if not line.lstrip().startswith("#")
    )
    return {
        name.strip(): value.strip() for name, separator, value in lines if separator
    }
