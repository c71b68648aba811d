"""Run the recognizer and matcher together. They share only the `ranked` table, so each can restart independently."""

from __future__ import annotations

from pyspark.sql import DataFrame

from phrasewatch.operators.active import RETAINED_WINDOWS
from phrasewatch.settings import RELOAD_SECONDS, Settings
from phrasewatch.streaming.matcher import (
    LatestPatternsMatcher,
    make_as_of_matcher,
    start_matcher,
)
from phrasewatch.streaming.recognizer import start_recognizer
from phrasewatch.streaming.run import StreamRun


def start_recognizer_and_matcher(
    run: StreamRun,
    messages_to_mine: DataFrame,
    messages_to_match: DataFrame,
    settings: Settings,
    reload_seconds: float = RELOAD_SECONDS,
) -> None:
    """Start both jobs, each with its own topic reader. Lines without a valid timestamp are mined but not matched.

    A live run matches against the latest patterns. In a backlog run the recognizer finishes before the matcher starts,
    so each line is matched against the patterns as of its record time to avoid look-ahead.
    """
    ranked = run.store.table("ranked")
    top_k = settings.top_k
    start_recognizer(run, messages_to_mine, settings)
    if run.backlog:
        matcher = make_as_of_matcher(ranked.read, top_k)
    else:
        matcher = LatestPatternsMatcher(
            lambda: ranked.read_newest(RETAINED_WINDOWS * top_k), top_k, reload_seconds
        )
    start_matcher(run, messages_to_match, matcher)
