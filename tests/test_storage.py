from __future__ import annotations

import shutil
import tempfile
from types import SimpleNamespace

import pytest

from surveymart.schemas import LONG, Table, struct
from surveymart.storage.scratch import new_scratch_path

NUMBERS = Table("numbers", struct(id=LONG))


class FakeSparkContext:
    """Minimal SparkContext stub for simulating local and cluster deployments."""

    applicationId = "app"

    def __init__(self, master):
        self.master, self.folder = master, None

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, checkpoint_dir):
        self.folder = checkpoint_dir


def make_fake_session(master, conf):
    return SimpleNamespace(sparkContext=FakeSparkContext(master), conf=conf)


def test_scratch_path_is_under_shared_checkpoint_dir():
    spark = make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert new_scratch_path(spark, "step").startswith(
        "hdfs:///shared/surveymart/app/step-"
    )


def test_local_session_without_checkpoint_dir_uses_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    assert new_scratch_path(make_fake_session("local[2]", {}), "step").startswith(
        str(tmp_path)
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_fake_session(master, {}), "step")
