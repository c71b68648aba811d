"""Plain Parquet tables with idempotent, atomic writes.

Spark's `overwrite` mode deletes before it writes, and `append` duplicates a replayed micro-batch. Here every write goes
to a hidden staging folder instead and is committed with a single rename. Committed data is never modified or deleted.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable
from itertools import groupby, islice
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from phrasewatch.functions.times import utc_day
from phrasewatch.sources.folders import (
    StagingFolder,
    Folder,
    CommitLog,
    Commit,
    literal_glob,
)
from phrasewatch.sources.tables import batch_limit_options

_PACKED = "packed"


class _DatePartition(NamedTuple):
    """A single date partition within a commit."""

    path: str
    is_rewrite: bool
    number: int
    day: str


class ParquetFolders:
    """Base class for tables stored as Parquet folders with a common schema and root folder."""

    def __init__(self, folder: Folder, schema: str) -> None:
        self.folder = folder
        self.schema: StructType = StructType.fromDDL(schema)

    def _columns(self) -> list[Column]:
        return [F.col(field.name).cast(field.dataType) for field in self.schema]

    def _read(self, paths: Iterable[str]) -> DataFrame:
        globs = [literal_glob(f"{self.folder.path}/{path}") for path in paths]
        if globs:
            return self.folder.spark.read.schema(self.schema).parquet(*globs)
        null_columns = [
            F.lit(None).cast(field.dataType).alias(field.name) for field in self.schema
        ]
        return self.folder.spark.range(0).select(*null_columns).limit(0)


class DailyTable(ParquetFolders):
    """A table partitioned by the UTC date of `time_column`, appended to by one job and rewritten by batch jobs.

        appended/../<number>_<token>/day=<date>/          one folder per appended batch
        rewritten/<number>_<revision>/day=<date>/         replaces the partition's data up to append <number>
        rewritten/<number>_<revision>_packed/day=<date>/  compacts the appends since the previous compaction

    A rewrite records the last append it read, so it can run concurrently with a streaming writer. Appending and
    reading the latest appends take constant time regardless of the number of commits.
    """

    def __init__(self, folder: Folder, schema: str, time_column: str) -> None:
        super().__init__(folder, schema)
        self.time_column = time_column
        self._appends = CommitLog(folder, "appended")

    def read(self, days: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table, optionally limited to the given dates. Later writes don't affect the result."""
        return self._read_days(_current_partitions(self._parts()), days)

    def position(self) -> int:
        """Return the commit number of the latest append, or 0 if there is none."""
        latest = self._appends.newest()
        return latest.number if latest else 0

    def read_since(self, position: int) -> DataFrame:
        """Read all rows written since `position`. After a rewrite, the result also includes older rows."""
        return self._read_days(_current_partitions(self._parts(after=position)), None)

    def read_batch(self, token: str) -> DataFrame:
        """Read only the rows appended with `token`, which must be its writer's latest token."""
        return self._read_days(
            self._parts_of(filter(None, [self._appends.find(token)])), None
        )

    def read_stream(self, *, bounded: bool = False) -> DataFrame:
        """Stream the appended rows, ignoring rewrites. With `bounded`, an append may be split across micro-batches."""
        appends_folder = self.folder / "appended"
        spark = self.folder.spark
        appends_folder.create()
        reader = spark.readStream.schema(self.schema).options(
            **(batch_limit_options(spark) if bounded else {})
        )
        return reader.parquet(appends_folder.path, recursiveFileLookup=True)

    def read_newest(self, row_count: int) -> DataFrame:
        """Read a superset of the latest `row_count` rows. Assumes that appends arrive in time order."""
        rewritten_partitions, last_compacted = self._rewritten_parts()
        appends, partitions = self._appends.newest_first(
            after=last_compacted
        ), _current_partitions(rewritten_partitions)
        min_partitions = len(partitions) + row_count
        while len(partitions) < min_partitions and (
            next_commits := list(islice(appends, row_count))
        ):
            partitions = _current_partitions(partitions + self._parts_of(next_commits))
        days = sorted(
            {partition.day for partition in partitions}, key=_day_sort_key, reverse=True
        )
        num_days = 2
        while (
            num_days < len(days)
            and self._read_days(partitions, days[:num_days]).limit(row_count).count()
            < row_count
        ):
            num_days *= 2
        return self._read_days(partitions, days[:num_days])

    def read_span_of(self, df: DataFrame) -> DataFrame:
        """Read the stored rows that could share a timestamp with `df`, pruning by its dates and time range."""
        partitions = _current_partitions(self._parts())
        time_micros = F.unix_micros(self.time_column)
        day = utc_day(self.time_column).cast("string")
        daily_ranges = (
            df.groupBy(day).agg(F.min(time_micros), F.max(time_micros)).collect()
            if partitions
            else []
        )
        if not daily_ranges:
            return self._read([])
        days, min_times, max_times = zip(*daily_ranges)
        start = F.timestamp_micros(F.lit(min(min_times)))
        end = F.timestamp_micros(F.lit(max(max_times)))
        return self._read_days(partitions, days).filter(
            F.col(self.time_column).between(start, end)
        )

    def days_of(self, df: DataFrame, time_column: str | None = None) -> list[str]:
        """Return the distinct partition dates that `df` would be written to."""
        days_df = df.select(
            utc_day(time_column or self.time_column).alias("day")
        ).distinct()
        return [day for (day,) in days_df.select(F.col("day").cast("string")).collect()]

    def last_id(self, column: str) -> int:
        """Return the high-water mark of a column that increases with each append, or -1 for a new table."""
        last_append = list(islice(self._appends.newest_first(), 1))
        rewritten_partitions, _ = self._rewritten_parts(
            after=last_append[0].number if last_append else 0
        )
        paths = [
            partition.path
            for partition in self._parts_of(last_append) + rewritten_partitions
        ]
        max_id = self._read(paths).agg(F.max(column)).first()[0] if paths else None
        return -1 if max_id is None else max_id

    def has(self, token: str) -> bool:
        """Return whether rows were appended with `token`. Only its writer's latest commit is checked."""
        return self._appends.find(token) is not None

    def append(self, df: DataFrame, token: str | None = None) -> bool:
        """Append `df`. If the idempotency token was already committed, skip the write and return False."""
        if token and self.has(token):
            return False
        staging = self._draft(df)
        if staging.glob("day=*"):
            self._appends.publish(
                staging,
                token,
                after=max((commit.number for commit in self._rewrites()), default=0),
            )
        else:
            staging.discard()
        return True

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        days: Collection[str] | None = None,
    ) -> None:
        """Rewrite the given date partitions (all by default) by applying `transform`. Other dates are untouched."""
        rewrites = self._rewrites()
        partitions = self._parts()
        staging = self._draft(
            transform(self._read_days(_current_partitions(partitions), days))
        )
        written_days = set(map(_parse_day, staging.glob("day=*")))
        target_days = (
            written_days | {partition.day for partition in partitions}
            if days is None
            else set(days)
        )
        if written_days - target_days:
            raise ValueError(
                f"rewriting {self.folder.path} made rows for other dates: {sorted(written_days - target_days)}"
            )
        for day in target_days - written_days:
            # An empty folder acts as a tombstone for a partition with no remaining rows.
            (staging / f"day={day}").create()
        if target_days:
            self._publish_rewrite(staging, rewrites, partitions)
        else:
            staging.discard()

    def compact(self) -> None:
        """Copy the appends not yet compacted into a few large files, which readers then use instead."""
        rewrites = self._rewrites()
        partitions = self._parts()
        uncompacted = [
            partition
            for partition in _current_partitions(partitions)
            if partition.path.startswith("appended/")
        ]
        if len({partition.number for partition in uncompacted}) > 1:
            self._publish_rewrite(
                self._draft(self._read_days(uncompacted, None)),
                rewrites,
                partitions,
                f"_{_PACKED}",
            )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with `df`."""
        self.rewrite(lambda _: df)

    def upsert(
        self, df: DataFrame, key: list[str], replacing: DataFrame | None = None
    ) -> None:
        """Upsert `df` by `key`. If `replacing` is given, its keys select the stored rows to delete instead.

        The key must include the time column; only the affected date partitions are rewritten.
        """
        keys_df = df if replacing is None else replacing
        self.rewrite(
            lambda stored_df: stored_df.join(keys_df, key, "left_anti").unionByName(df),
            self.days_of(keys_df),
        )

    def superseded_folders(self) -> list[str]:
        """List the commit folders fully superseded by rewrites. They can be expired once no reader still uses them."""
        commits = [*self._appends.newest_first(), *self._rewrites()]
        in_use = {
            partition.path.rpartition("/")[0]
            for partition in _current_partitions(self._parts())
        }
        # Retain the latest append, which may be the only remaining record of the maximum ID, and the latest
        # compaction, which tells readers where the uncompacted appends begin.
        in_use.update(
            commit.path for commit in commits[:1] if commit.path.startswith("appended/")
        )
        in_use.update(
            [commit.path for commit in commits if commit.token.endswith(_PACKED)][-1:]
        )
        return sorted(
            f"{self.folder.path}/{commit.path}"
            for commit in commits
            if commit.path not in in_use
        )

    def _rewrites(self) -> list[Commit]:
        parsed_paths = (
            (path, path.rpartition("/")[2].partition("_"))
            for path in self.folder.glob("rewritten/*")
        )
        return [
            Commit(path, int(number), revision)
            for path, (number, _, revision) in parsed_paths
        ]

    def _rewritten_parts(self, after: int = 0) -> tuple[list[_DatePartition], int]:
        """Return the rewrite and compaction partitions that may follow append `after`, and the last compacted append."""
        commits = [commit for commit in self._rewrites() if commit.number >= after]
        compactions = [
            commit
            for commit in commits
            if commit.token.endswith(_PACKED) and commit.number > after
        ]
        rewritten = self._parts_of(
            (commit for commit in commits if not commit.token.endswith(_PACKED)),
            is_rewrite=True,
        )
        return rewritten + self._parts_of(compactions), max(
            (commit.number for commit in compactions), default=after
        )

    def _parts(self, after: int = 0) -> list[_DatePartition]:
        rewritten_partitions, last_compacted = self._rewritten_parts(after)
        return rewritten_partitions + self._parts_of(
            self._appends.newest_first(after=last_compacted)
        )

    def _parts_of(
        self, commits: Iterable[Commit], *, is_rewrite: bool = False
    ) -> list[_DatePartition]:
        partitions = []
        for parent_path, commit_group in groupby(
            commits, key=lambda commit: commit.path.rpartition("/")[0]
        ):
            numbers_by_name = {
                commit.path.rpartition("/")[2]: commit.number for commit in commit_group
            }
            for path in self.folder.glob(
                f"{parent_path}/{{{','.join(map(literal_glob, numbers_by_name))}}}/day=*"
            ):
                partitions.append(
                    _DatePartition(
                        path,
                        is_rewrite,
                        numbers_by_name[path.split("/")[-2]],
                        _parse_day(path),
                    )
                )
        return partitions

    def _read_days(
        self, partitions: Iterable[_DatePartition], days: Collection[str] | None
    ) -> DataFrame:
        return self._read(
            partition.path
            for partition in partitions
            if days is None or partition.day in days
        )

    def _draft(self, df: DataFrame) -> StagingFolder:
        staging = StagingFolder(self.folder)
        output_df = df.select(*self._columns(), utc_day(self.time_column).alias("day"))
        output_df.write.parquet(staging.path, partitionBy="day")
        return staging

    def _publish_rewrite(
        self,
        staging: StagingFolder,
        base_rewrites: list[Commit],
        base_partitions: list[_DatePartition],
        suffix: str = "",
    ) -> None:
        if base_rewrites != self._rewrites():
            raise RuntimeError(
                f"another job rewrote {self.folder.path} meanwhile; run this one again"
            )
        revision = (
            int(base_rewrites[-1].token.partition("_")[0]) + 1 if base_rewrites else 1
        )
        number = max((partition.number for partition in base_partitions), default=0)
        staging.publish_as(
            self.folder / f"rewritten/{number:010d}_{revision:010d}{suffix}"
        )


class SnapshotTable(ParquetFolders):
    """A keyed table where each write commits a full snapshot under `versions`. Readers see the latest version."""

    def __init__(self, folder: Folder, schema: str) -> None:
        super().__init__(folder, schema)
        self._versions = CommitLog(folder, "versions")

    def read(self) -> DataFrame:
        """Read the latest version, or return an empty DataFrame if there is none."""
        return self._read(
            version.path for version in islice(self._versions.newest_first(), 1)
        )

    def token(self) -> str | None:
        """Return the token of the latest version, or None if there is none."""
        latest = self._versions.newest()
        return latest and latest.token

    def write(self, df: DataFrame, token: str | None = None) -> bool:
        """Commit a new version. If the idempotency token was already committed, skip the write and return False."""
        if token and self._versions.find(token):
            return False
        staging = StagingFolder(self.folder)
        df.select(*self._columns()).write.parquet(staging.path)
        self._versions.publish(staging, token)
        return True

    def superseded_folders(self) -> list[str]:
        """List the folders of all versions except the latest. They can be expired."""
        return sorted(
            f"{self.folder.path}/{version.path}"
            for version in self._versions.newest_first()
        )[:-1]


def _current_partitions(partitions: list[_DatePartition]) -> list[_DatePartition]:
    """Return each date's latest rewrite and any later appends. Rewrites must be in commit order."""
    rewrites = {
        partition.day: partition for partition in partitions if partition.is_rewrite
    }
    appends = [
        p
        for p in partitions
        if p.day not in rewrites or p.number > rewrites[p.day].number
    ]
    return [*rewrites.values(), *appends]


def _parse_day(path: str) -> str:
    return path.rpartition("day=")[2]


def _day_sort_key(day: str) -> tuple[int, str]:
    year, month_and_day = day[:-6], day[-5:]
    return int(year), month_and_day
