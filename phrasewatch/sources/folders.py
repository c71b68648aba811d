"""Path utilities and a commit log for any Hadoop-compatible file system.

PySpark has no file system API of its own, so all calls to the Hadoop FileSystem API are confined to this module.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import closing
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import SparkSession


def literal_glob(path: str) -> str:
    """Escape glob metacharacters so that the path matches literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A path on the session's Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether a file or folder exists at the path."""
        return self._files().exists(self._location())

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        return self._files().isFile(self._location())

    def create(self) -> None:
        """Create the folder and its parents if they don't exist."""
        self._files().mkdirs(self._location())

    def modified_at(self) -> datetime:
        """Return the file's last modification time in UTC."""
        return datetime.fromtimestamp(
            self._files().getFileStatus(self._location()).getModificationTime() / 1000,
            UTC,
        )

    def read_text(self) -> str:
        """Read a small file as text."""
        with closing(self._files().open(self._location())) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Write a small text file. Fails if the file already exists."""
        with closing(self._files().create(self._location(), False)) as stream:
            stream.write(text.encode())

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths matching `pattern`, relative to this folder. They must not contain commas."""
        fs = self._files()
        statuses = fs.globStatus(
            Folder(self.spark, f"{literal_glob(self.path)}/{pattern}")._location()
        )
        if not statuses:
            return []
        # Fetch all paths as one string, because a Py4J call per path takes seconds once there are thousands.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)[
            1:-1
        ]
        return sorted(
            listing.replace(
                f"{fs.makeQualified(self._location()).toString()}/", ""
            ).split(",")
        )

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    def _location(self):
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    def _files(self):
        return self._location().getFileSystem(self.spark._jsc.hadoopConfiguration())


class StagingFolder(Folder):
    """A unique, hidden folder for staging a write so that it becomes visible to readers atomically."""

    def __init__(self, parent: Folder) -> None:
        super().__init__(parent.spark, f"{parent.path}/_drafts/{uuid.uuid4().hex}")

    def discard(self) -> None:
        """Delete the folder at its current path, even if it has been published."""
        self._files().delete(self._location(), True)

    def publish_as(self, target: Folder) -> None:
        """Atomically rename the staging folder to `target`, which must not exist."""
        fs = self._files()
        target_path = target._location()
        fs.mkdirs(target_path.getParent())
        if fs.exists(target_path) or not fs.rename(self._location(), target_path):
            raise OSError(f"could not publish {self.path} as {target.path}")
        self.path = target.path


class Commit(NamedTuple):
    """A committed folder in a `CommitLog`. Its path is relative to the log's parent folder."""

    path: str
    number: int
    token: str


class CommitLog:
    """An append-only log of `<name>/<shard>/<subshard>/<number>_<token>` folders. Supports one writer at a time.

    Each subshard holds 100 commits and each shard 100 subshards, so finding the latest takes three small listings.
    """

    def __init__(self, parent: Folder, name: str) -> None:
        self._parent = parent
        self._name = name

    def newest_first(self, after: int = 0) -> Iterator[Commit]:
        """Yield the commits numbered above `after`, newest first. Subshards are listed lazily."""
        for shard in reversed(self._parent.glob(f"{self._name}/*")):
            for subshard in reversed(self._parent.glob(f"{shard}/*")):
                for path in reversed(self._parent.glob(f"{subshard}/*")):
                    number, _, token = path.rpartition("/")[2].partition("_")
                    if int(number) <= after:
                        return
                    yield Commit(path, int(number), token)

    def newest(self) -> Commit | None:
        """Return the latest commit, or None if the log is empty."""
        return next(self.newest_first(), None)

    def find(self, token: str) -> Commit | None:
        """Find a commit by its `<writer>-<batch>` token. Writers only retry their last batch, so only that is checked."""
        writer_id = token.rpartition("-")[0] or token
        writer_commits = (
            c
            for c in self.newest_first()
            if (c.token.rpartition("-")[0] or c.token) == writer_id
        )
        latest = next(writer_commits, None)
        return latest if latest and latest.token == token else None

    def publish(
        self, staging: StagingFolder, token: str | None = None, after: int = 0
    ) -> None:
        """Publish the staging folder as the next commit, numbered above both the latest commit and `after`."""
        latest = self.newest()
        padded_number = f"{max(latest.number if latest else 0, after) + 1:010d}"
        subshard = self._parent / self._name / padded_number[:6] / padded_number[6:8]
        staging.publish_as(subshard / f"{padded_number}_{token or uuid.uuid4().hex}")
