from unittest.mock import Mock

import pytest

from phrasewatch.session import session_settings, get_shared_folder


def mock_cluster_session(conf):
    return Mock(
        conf=conf, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )


def test_cluster_uses_configured_checkpoint_dir():
    session = mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})

    assert get_shared_folder(session) == "hdfs:///shared"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_cluster_session({}))


def test_session_settings_restores_previous_values(spark):
    keys = ["spark.sql.shuffle.partitions", "spark.sql.files.maxRecordsPerFile"]

    with session_settings(spark, dict.fromkeys(keys, "3")):
        assert [spark.conf.get(key) for key in keys] == ["3", "3"]

    assert [spark.conf.get(key, None) for key in keys] == ["8", None]
