"""Publish stored log files to the topic, and split the topic's messages into valid and rejected entries."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from phrasewatch.operators.messages import (
    OK,
    filter_accepted,
    to_topic_messages,
    decode_entries,
    fail_on_reject,
    file_lines,
    filter_rejected,
)
from phrasewatch.session import SMALL_SPLITS_CONF, cached, session_settings
from phrasewatch.sources.store import Store
from phrasewatch.sources.topics import Topic

log = logging.getLogger(__name__)


def publish_files(files: DataFrame, topic: Topic, sent_at: Column | None = None) -> int:
    """Publish one JSON message per line, including blank and duplicate lines, and return the message count."""
    metrics = Observation()
    topic.publish(
        to_topic_messages(file_lines(files), sent_at).observe(
            metrics, F.count("*").alias("messages")
        )
    )
    log.info("sent %d messages", metrics.get["messages"])
    return metrics.get["messages"]


def validate_and_store_messages(
    messages: DataFrame, store: Store, *, strict: bool = False
) -> None:
    """Overwrite `entries` with the valid messages, and `rejected_entries` with the rest, including payload and reason.

    With `strict`, fail on the first rejected message and leave both tables unchanged.
    """
    # Decode once and cache for both tables. Only rejected rows retain their payload in the cache.
    entries = decode_entries(messages).withColumn(
        "payload", F.when(F.col("status") != OK, F.col("payload"))
    )
    with session_settings(store.spark, SMALL_SPLITS_CONF), cached(entries):
        store.table("entries").replace(
            fail_on_reject(entries) if strict else filter_accepted(entries)
        )
        store.table("rejected_entries").replace(
            filter_rejected(entries).hint("rebalance")
        )
