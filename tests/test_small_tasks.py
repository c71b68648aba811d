"""Check that task count, not task size, grows with the input, regardless of the session's partition settings."""

import pytest
from pyspark.sql import functions as F

from phrasewatch.operators import growth, mining, segments, suffixes, tuning
from phrasewatch.session import session_settings, small_tasks
from tests.support import timestamp_at, make_df, rows

NUM_FILES = 12


@pytest.fixture(autouse=True)
def one_large_task(spark):
    """Configure a single scan task (despite a 16 MB open cost per file) and a single shuffle partition."""
    settings = {
        "spark.sql.files.openCostInBytes": "16m",
        "spark.sql.files.maxPartitionBytes": "1g",
        "spark.sql.files.minPartitionNum": "1",
        "spark.sql.shuffle.partitions": "1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def lines(spark, tmp_path):
    log_col = F.format_string("job n%d done", "id").alias("log")
    spark.range(60, numPartitions=NUM_FILES).select(
        F.lit(timestamp_at(60)).alias("window_end"), log_col
    ).write.parquet(f"{tmp_path}/in")
    return spark.read.parquet(f"{tmp_path}/in")


@pytest.mark.parametrize("by", [[], mining.WINDOW_KEYS])
def test_word_count_uses_one_task_per_small_split(lines, by):
    assert lines.rdd.getNumPartitions() == 1

    vocabulary_df = segments.frequent_words(lines, by, 2)

    assert rows(vocabulary_df, "occurrence") == [(60,), (60,)]
    assert vocabulary_df.rdd.getNumPartitions() == NUM_FILES


def test_threshold_sweep_aggregation_preserves_mining_parallelism(lines, monkeypatch):
    monkeypatch.setattr(mining, "MAX_EXPANDED_WORDS", 10)
    monkeypatch.setattr(suffixes, "WORDS_PER_TASK", 10)

    result_df = tuning.sweep_thresholds(lines, [1, 60, 61])

    assert rows(result_df) == [
        (1, 242, 242, 1, 1, 3),
        (60, 2, 2, 1, 0, 1),
        (61, 0, 0, 0, 0, 0),
    ]
    assert result_df.rdd.getNumPartitions() >= 180 / suffixes.WORDS_PER_TASK


def test_small_tasks_restores_session_config_on_error(spark, lines):
    original_conf = spark.conf.getAll

    with pytest.raises(KeyError), small_tasks(lines):
        raise KeyError

    assert spark.conf.getAll == original_conf


def test_large_family_does_not_cause_partition_skew(spark):
    base_pattern = "has moved on to"
    patterns = [
        base_pattern,
        *(
            f"n{i} {suffix}"
            for i in range(100)
            for suffix in ("has moved on", base_pattern)
        ),
    ]
    records = [
        (pattern, len(pattern.split()), 1, 2.0 ** len(pattern.split()))
        for pattern in patterns
    ]
    frequent_df = make_df(
        spark, "pattern string, words int, occurrence bigint, score double", records
    )

    result_df = growth.group_into_families(frequent_df.repartition(NUM_FILES))

    assert rows(result_df) == [
        (pattern, 1, f"n0 {base_pattern}", len(patterns))
        for pattern in sorted(patterns)
    ]
    assert (
        max(
            count
            for _, count in rows(result_df.groupBy(F.spark_partition_id()).count())
        )
        < len(patterns) / 4
    )
