"""Test that intermediate results use the shared checkpoint directory and cleanup removes nothing else."""

from __future__ import annotations

import pytest

from candlewick.scratch import CHECKPOINT_SETTING, checkpoint, scratch_scope, stage


@pytest.fixture
def named_folder(spark, monkeypatch):
    """Return a function that patches the session's checkpoint directory to simulate cluster config."""

    def set_checkpoint_dir(path: str | None) -> None:
        original_get = spark.conf.get
        monkeypatch.setattr(
            spark.conf,
            "get",
            lambda key, *default: (
                path if key == CHECKPOINT_SETTING else original_get(key, *default)
            ),
        )

    return set_checkpoint_dir


def test_scratch_scope_removes_only_its_own_files(spark, tmp_path, named_folder):
    named_folder(str(tmp_path))
    (tmp_path / "other.txt").touch()
    existing_df = stage(spark.range(3))
    paths_before = set(tmp_path.rglob("*"))
    with scratch_scope(spark):
        assert stage(spark.range(5)).count() == checkpoint(spark.range(5)).count() == 5
        assert set(tmp_path.rglob("*")) > paths_before
    assert set(tmp_path.rglob("*")) == paths_before
    assert existing_df.count() == 3


def test_checkpoint_dir_is_required_on_cluster(spark, monkeypatch, named_folder):
    named_folder(None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        stage(spark.range(1))
