"""Backfill recognizer and matcher output by reprocessing retained messages."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phrasewatch.operators.active import with_matches_as_of
from phrasewatch.operators.messages import decode_lines_with_rejects, extract_log_lines
from phrasewatch.operators.mining import with_window_end, recognize
from phrasewatch.operators.tuning import parse_profiles, recognize_per_profile
from phrasewatch.session import cached, materialize
from phrasewatch.settings import Settings
from phrasewatch.sources.store import Store

log = logging.getLogger(__name__)

_MESSAGE_KEY = ["message_id", "record_time"]


def backfill_rankings(messages: DataFrame, store: Store, settings: Settings) -> None:
    """Recompute every one-minute window that has log lines, and overwrite only those windows in `ranked`.

    Messages without a log line go to `backfill_quarantine`. Messages are decoded once and cached for both outputs.
    """
    with cached(decode_lines_with_rejects(messages)) as decoded:
        rejected = decoded.filter(F.col("reason").isNotNull()).drop("log")
        store.table("backfill_quarantine").upsert(
            rejected.hint("rebalance"), _MESSAGE_KEY
        )

        lines = decoded.filter(F.col("reason").isNull()).select("record_time", "log")
        affected_windows = materialize(
            with_window_end(lines).select("window_end").distinct()
        )
        rankings = recognize(lines, settings.min_occurrence, settings.top_k).withColumn(
            "origin", F.lit("recomputed")
        )
        store.table("ranked").upsert(
            rankings, ["window_end"], replacing=affected_windows
        )


def backfill_matches(
    messages: DataFrame, ranked: DataFrame, store: Store, settings: Settings
) -> None:
    """Match each line against the patterns ranked as of its record time, replacing its rows in `replayed_matches`."""
    lines = extract_log_lines(messages).select("message_id", "record_time", "log")
    lines_with_matches = with_matches_as_of(
        lines, ranked, settings.top_k, times=messages
    )
    matches = lines_with_matches.select(*_MESSAGE_KEY, F.inline_outer("found")).filter(
        F.col("pattern").isNotNull()
    )
    store.table("replayed_matches").upsert(matches, _MESSAGE_KEY, replacing=messages)


def compare_profiles(messages: DataFrame, profiles: DataFrame) -> DataFrame:
    """Run the recognizer with each valid settings profile, and log the validation errors of invalid profiles."""
    parsed_profiles = parse_profiles(profiles)
    for profile in parsed_profiles.filter(
        F.size("settings_at_fault") > 0
    ).toLocalIterator():
        invalid_keys = " and ".join(profile.settings_at_fault)
        log.warning(
            "profile %r is invalid: %s must be a positive whole number",
            profile.profile_name,
            invalid_keys,
        )
    return recognize_per_profile(
        with_window_end(extract_log_lines(messages)), parsed_profiles
    )
