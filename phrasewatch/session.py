"""Spark session setup, and helpers for persisting intermediate results to shared storage to survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings that Spark reads only once, at startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every expression doubles the time it takes to plan a micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A running deployment cycles through more than the default 100 generated classes.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Streaming jobs create checkpoints continuously; let Spark clean up those that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

# Spark's default Parquet timestamp type has no statistics, so time filters could not skip any row groups.
TIMESTAMP_PUSHDOWN_CONF = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

# Decoded messages are many times their on-disk size, and a task caches and rereads its entire input split at once.
SMALL_SPLITS_CONF = {"spark.sql.files.maxPartitionBytes": "16m"}

# AQE coalesces shuffle partitions up to 64 MB. Compressed words grow tenfold in memory once a task hashes them.
SMALL_SHUFFLE_PARTITIONS_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m"
}

SESSION_DEFAULTS = {
    **TIMESTAMP_PUSHDOWN_CONF,
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A megabyte of shuffled text expands to a million patterns, so even small shuffles benefit from several tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}


def build_session(
    app_name: str = "phrasewatch", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a SparkSession tuned for the jobs. The tuning does not affect results.

    `overrides` takes precedence over both `STARTUP_SETTINGS` and `SESSION_DEFAULTS`. Values set through spark-submit
    take precedence over `SESSION_DEFAULTS`.
    """
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**STARTUP_SETTINGS, **(overrides or {})})
        .getOrCreate()
    )
    spark_conf = spark.sparkContext.getConf()
    for name, value in SESSION_DEFAULTS.items():
        if not spark_conf.contains(name):
            spark.conf.set(name, value)
    return spark


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by `spark.checkpoint.dir`.

    Only a single-machine session without that setting gets a temporary folder instead, which goes with the process.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="phrasewatch-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared folder."""
    return f"{get_shared_folder(spark)}/phrasewatch-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared folder, truncating the lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_parquet(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet so that Spark estimates their size from the files. Required for iterative joins.

    A checkpoint inherits its plan's size estimate, and a join multiplies the estimates of its inputs. In a loop, the
    estimate's digit count grows exponentially, until query planning exhausts time and memory.
    """
    folder = new_scratch_folder(rows.sparkSession)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of the block and unpersist them on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override SQL settings. A streaming query started inside the block keeps them for its lifetime."""
    previous_values = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def small_tasks(rows: DataFrame) -> Iterator[None]:
    """Within the block, read `rows` in small input splits and use at least one shuffle partition per split.

    An aggregation task holds all of its keys in memory. When key cardinality grows with the input, more rows must
    produce more tasks rather than larger ones. Counting the splits executes any shuffle upstream of `rows`, so
    `materialize` them first if that is expensive.
    """
    spark = rows.sparkSession
    conf_key = "spark.sql.shuffle.partitions"
    with session_settings(spark, SMALL_SPLITS_CONF | SMALL_SHUFFLE_PARTITIONS_CONF):
        # A DataFrame keeps the splits from its first physical plan, so count them on a new DataFrame.
        num_partitions = max(
            rows.select("*").rdd.getNumPartitions(), int(spark.conf.get(conf_key))
        )
        with session_settings(spark, {conf_key: str(num_partitions)}):
            yield
