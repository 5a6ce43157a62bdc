"""Where the library puts its working files."""

from __future__ import annotations

import pytest

from stratus import session


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master, checkpoint=None):
        self.master = master
        self.checkpoint = checkpoint

    def getCheckpointDir(self):
        return self.checkpoint

    def setCheckpointDir(self, path):
        self.checkpoint = path


class _Session:
    def __init__(self, master, conf=None, checkpoint=None):
        self.conf = _Conf(conf or {})
        self.sparkContext = _Context(master, checkpoint)


def test_configured_folder_is_used():
    fake = _Session("yarn", {"spark.checkpoint.dir": "hdfs://nn/shared/"})
    assert session.shared_dir(fake) == "hdfs://nn/shared"
    assert fake.sparkContext.checkpoint == "hdfs://nn/shared/"


def test_cluster_without_a_shared_folder_is_refused():
    with pytest.raises(RuntimeError):
        session.shared_dir(_Session("spark://master:7077"))


def test_local_mode_falls_back_to_a_new_folder():
    fake = _Session("local[2]")
    folder = session.shared_dir(fake)
    assert folder and fake.sparkContext.checkpoint == folder
    assert session.run_dir(fake, "x") != session.run_dir(fake, "x")


def test_the_real_session_has_a_shared_folder(spark):
    assert session.shared_dir(spark)
