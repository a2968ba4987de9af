"""Where intermediate tables may go."""

from types import SimpleNamespace

import pytest

from msgpulse.session import checkpoint_root


def session(master, setting=None, current=None):
    """A stand-in with just the parts of a session that are read."""
    state = {"dir": current}
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: state["dir"],
                              setCheckpointDir=lambda d: state.update(dir=d))
    return SimpleNamespace(conf=SimpleNamespace(get=lambda key, default: setting), sparkContext=context)


def test_setting_wins():
    assert checkpoint_root(session("yarn", "hdfs:///shared/")) == "hdfs:///shared"


def test_only_local_sessions_get_a_temporary_folder():
    assert "msgpulse-checkpoints-" in checkpoint_root(session("local[4]"))
    assert checkpoint_root(session("yarn", current="hdfs:///c")) == "hdfs:///c"
    for master in ("yarn", "spark://host:7077", "local-cluster[3,2,1024]"):
        with pytest.raises(ValueError, match="spark.checkpoint.dir"):
            checkpoint_root(session(master))
