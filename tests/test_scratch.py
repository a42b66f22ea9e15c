"""Tests that intermediate tables use the shared checkpoint directory and cleanup removes nothing else."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from deskwatch.filesystem import ManagedDirectory
from deskwatch.scratch import materialize, scratch_dir, scratch_scope, staged


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in uri for uri in files)


def test_staged_table_is_removed_on_error(spark):
    with pytest.raises(KeyError), staged(spark.range(3)) as staged_df:
        first_file, *_ = (Path(urlparse(uri).path) for uri in staged_df.inputFiles())
        assert first_file.exists()
        raise KeyError
    assert not first_file.parent.exists()


def test_scratch_scope_removes_only_dirs_created_within_it(spark):
    def create_scratch_dir() -> Path:
        return Path(urlparse(scratch_dir(spark, "table")).path)

    existing_dir = create_scratch_dir()
    with pytest.raises(KeyError), scratch_scope():
        outer_dir = create_scratch_dir()
        with scratch_scope():
            inner_dir = create_scratch_dir()
        assert outer_dir.exists() and not inner_dir.exists()
        raise KeyError
    assert (
        existing_dir.exists()
        and not outer_dir.exists()
        and create_scratch_dir().exists()
    )


def test_removing_managed_directory_preserves_siblings(spark, tmp_path):
    (tmp_path / "theirs").touch()
    ManagedDirectory(spark, str(tmp_path), "mine").remove()
    assert [entry.name for entry in tmp_path.iterdir()] == ["theirs"]


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_dir(SimpleNamespace(conf={}, sparkContext=context), "table")
