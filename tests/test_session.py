"""Tests for checkpoint directory selection and session config isolation."""

from types import SimpleNamespace

import pytest

from billstrata.session import BROADCAST_ROWS_KEY, clone_session, get_checkpoint_dir


def make_stub_session(master, conf):
    """Return a stub SparkSession, since a process can only run one real SparkContext."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: "".join(checkpoint_dirs),
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_uses_configured_checkpoint_dir():
    session = make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
    assert (
        get_checkpoint_dir(session)
        == session.sparkContext.getCheckpointDir()
        == "hdfs:///shared"
    )


def test_only_local_session_falls_back_to_temp_checkpoint_dir():
    local_session = make_stub_session("local[2]", {})
    assert get_checkpoint_dir(local_session) == get_checkpoint_dir(local_session)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_stub_session("yarn", {}))


def test_cloned_session_overrides_do_not_leak_into_shared_session(spark, as_if_large):
    config_keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.session.timeZone",
        BROADCAST_ROWS_KEY,
    )
    cloned_session = clone_session(spark, {config_keys[0]: "9"})
    assert list(map(cloned_session.conf.get, config_keys)) == [
        "9",
        "America/New_York",
        "0",
    ]
    assert spark.conf.get(config_keys[0]) == "4"
