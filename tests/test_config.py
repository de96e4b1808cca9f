"""Where jobs put checkpoints and output: the session setting, else a local fallback only in local mode."""

from __future__ import annotations

import os

import pytest

from pinsight.config import run_folder, work_root


class _Conf:
    def __init__(self, value):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == "spark.checkpoint.dir" and self.value else default


class _Context:
    def __init__(self, master, checkpoint=None):
        self.master = master
        self.checkpoint = checkpoint

    def getCheckpointDir(self):
        return self.checkpoint

    def setCheckpointDir(self, path):
        self.checkpoint = path


class _Session:
    def __init__(self, setting=None, master="local[2]", context_dir=None):
        self.conf = _Conf(setting)
        self.sparkContext = _Context(master, context_dir)


def test_setting_wins():
    assert work_root(_Session(setting="hdfs://shared/x/", context_dir="/other")) == "hdfs://shared/x"


def test_context_folder_is_used_when_setting_absent():
    assert work_root(_Session(context_dir="/ctx/abc")) == "/ctx/abc"


def test_local_session_gets_a_fresh_folder():
    session = _Session()
    root = work_root(session)
    assert os.path.isdir(root) and session.sparkContext.checkpoint == root


def test_cluster_session_without_setting_is_refused():
    with pytest.raises(ValueError):
        work_root(_Session(master="yarn"))


def test_runs_get_distinct_folders():
    session = _Session(setting="/shared")
    a, b = run_folder(session, "job"), run_folder(session, "job")
    assert a != b and a.startswith("/shared/job/")
