"""Resume a topic from a consumer group's committed offsets, e.g. when migrating from the jobs this library replaces."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phrasewatch.sources.folder_tables import SnapshotTable
from phrasewatch.sources.folders import Folder
from phrasewatch.sources.store import SNAPSHOT_TABLES, Store
from phrasewatch.streaming.run import StreamRun


class ConsumerGroup:
    """A consumer group's committed `offsets` (the next to read per partition) and its table of `delivered` messages.

    Each group has its own folder, so groups cannot change each other's offsets. Offset tables have one row per topic
    partition regardless of data volume, so they are broadcast.
    """

    def __init__(self, store: Store, name: str) -> None:
        self.name = name
        self.offsets = store.of_group(name).snapshot("offsets")
        self.delivered = store.of_group(name).table("delivered")
        self._query_name = f"group_{name}"
        # Starting offsets are stored with the checkpoint: a restart reuses them, and a reader without one uses the committed offsets.
        checkpoint = Folder(store.spark, store.checkpoint_of(self._query_name))
        self._starts = SnapshotTable(checkpoint / "starts", SNAPSHOT_TABLES["offsets"])

    def advance(self, offsets: DataFrame) -> None:
        """Commit rows of `partition_no` and `next_offset`. A partition's offset never decreases."""
        all_offsets = self.offsets.read().unionByName(offsets)
        self.offsets.write(
            all_offsets.groupBy("partition_no").agg(
                F.max("next_offset").alias("next_offset")
            )
        )

    def take_over(self, retained_messages: DataFrame) -> dict[int, int]:
        """Resolve each partition's starting offset: the committed one, or else just after its last retained message."""
        if self._starts.token() is None:
            committed = self.offsets.read()
            self._starts.write(
                committed.union(
                    _next_offsets(retained_messages).join(
                        committed, "partition_no", "left_anti"
                    )
                )
            )
        return dict(self._starts.read().collect())

    def start(self, run: StreamRun, messages: DataFrame) -> None:
        """Deliver each message exactly once from the starting offsets. Partitions added later are delivered in full."""
        if self._starts.token() is None:
            raise RuntimeError(f"call take_over before starting the group {self.name}")

        def deliver_batch(batch: DataFrame, token: str) -> None:
            self.delivered.append(
                self._with_starts(batch).filter(~F.col("skipped")), token
            )
            # Backlog batches can arrive out of offset order, so a backlog run commits offsets only at the end.
            if not run.backlog:
                self.advance(
                    self._starts.read().union(
                        _next_offsets(self.delivered.read_batch(token))
                    )
                )

        run.for_each_batch(self._query_name, messages, deliver_batch)
        if run.backlog:
            self.advance(
                self._starts.read().union(_next_offsets(self.delivered.read()))
            )

    def report(self, retained_messages: DataFrame) -> DataFrame:
        """Return the starting offset, skipped and delivered counts, delivered bytes and next offset per partition."""
        skipped = (
            self._with_starts(retained_messages)
            .filter("skipped")
            .select("partition_no", "skipped")
        )
        delivered = self.delivered.read().select(
            "partition_no", F.zeroifnull(F.octet_length("payload")).alias("bytes")
        )
        start_offsets = self._starts.read().withColumnRenamed(
            "next_offset", "start_offset"
        )
        combined = self.offsets.read()
        for df in (start_offsets, skipped, delivered):
            combined = combined.unionByName(df, allowMissingColumns=True)
        return combined.groupBy(
            F.lit(self.name).alias("group_name"), "partition_no"
        ).agg(
            F.max("start_offset").alias("start_offset"),
            F.count("skipped").alias("skipped_records"),
            F.count("bytes").alias("delivered_records"),
            F.zeroifnull(F.sum("bytes")).alias("delivered_bytes"),
            F.max("next_offset").alias("next_offset"),
        )

    def _with_starts(self, messages: DataFrame) -> DataFrame:
        is_skipped = F.coalesce(F.col("offset_no") < F.col("next_offset"), F.lit(False))
        return messages.join(
            F.broadcast(self._starts.read()), "partition_no", "left"
        ).withColumn("skipped", is_skipped)


def _next_offsets(messages: DataFrame) -> DataFrame:
    return messages.groupBy("partition_no").agg(
        (F.max("offset_no") + 1).alias("next_offset")
    )
