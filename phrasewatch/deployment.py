"""A deployment's settings and store, along with its configured topic and database."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from phrasewatch.operators.active import RETAINED_WINDOWS
from phrasewatch.settings import Settings
from phrasewatch.sources.database import Database
from phrasewatch.sources.files import resolve_object_path, read_log_files
from phrasewatch.sources.store import Store
from phrasewatch.sources.topics import FolderTopic, KafkaTopic, Reading, Topic


@dataclass(frozen=True)
class Deployment:
    """Resolves a job's sources and sinks, falling back to store directories if Kafka or a database isn't configured."""

    settings: Settings
    store: Store

    def topic(self, name: str | None = None) -> Topic:
        """Return the named topic, defaulting to the log topic."""
        name = name or self.settings.topic
        if self.settings.kafka_servers:
            return KafkaTopic(self.store.spark, self.settings.kafka_servers, name)
        return FolderTopic(self.store.root / "topics" / name)

    def messages(self, group: str | None = None, *, backlog: bool = False) -> DataFrame:
        """Read the log topic as a stream from the configured starting offsets."""
        return self.topic().read_stream(
            Reading(group, self.settings.starting_offsets, backlog)
        )

    def database(self) -> Database | None:
        """Return the dashboard database, or None if it isn't configured."""
        return (
            Database(self.store.spark, self.settings)
            if self.settings.jdbc_url
            else None
        )

    def log_files(self, paths: list[str]) -> DataFrame:
        """Read the given text files, resolving relative paths against the bucket if one is configured."""
        return read_log_files(
            self.store.spark,
            [resolve_object_path(path, self.settings.bucket) for path in paths],
        )

    def newest_ranked(self) -> DataFrame:
        """Read the latest ranked rows, which include the matcher's active patterns, from the database or else the store."""
        database = self.database()
        num_rows = RETAINED_WINDOWS * self.settings.top_k
        return (
            database.read_newest_ranked(num_rows)
            if database
            else self.store.table("ranked").read_newest(num_rows)
        )
