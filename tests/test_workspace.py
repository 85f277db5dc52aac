"""Tests for the storage location and cleanup of intermediate results."""

from __future__ import annotations

from pathlib import Path
from unittest import mock

import pytest

from feedmart import storage
from feedmart.cli import discover_queries
from feedmart.session import broadcast_limit, build_session, temporary_settings
from feedmart.workspace import (
    CHECKPOINT_DIR,
    materialize,
    new_folder,
    scratch_scope,
    get_checkpoint_dir,
)


def mock_session_without_directory(master: str) -> mock.Mock:
    session = mock.Mock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = master
    return session


def test_scratch_scope_removes_only_its_own_scratch_directories(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        storage.make_folder(spark, table_dir := new_folder(spark, "table"))
        (scratch_file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
        assert scratch_file.startswith(Path(spark.conf.get(CHECKPOINT_DIR)).as_uri())
    assert not storage.exists(spark, scratch_file)
    assert Path(table_dir).exists() and outer_df.count() == 3


def test_cluster_requires_shared_checkpoint_dir():
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        get_checkpoint_dir(mock_session_without_directory("yarn"))


def test_local_mode_defaults_to_temporary_checkpoint_dir():
    session = mock_session_without_directory("local[2]")
    get_checkpoint_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once()


def test_session_defaults_do_not_override_existing_settings(spark):
    assert spark.conf.get("spark.sql.broadcastTimeout") == "600"
    with temporary_settings(spark, {"spark.sql.broadcastTimeout": "5"}):
        assert build_session().conf.get("spark.sql.broadcastTimeout") == "5"


@pytest.mark.parametrize(
    "setting, limit", [("-1", -1), ("10MB", 10 * 2**20), ("512b", 512)]
)
def test_broadcast_limit_parses_size_units(spark, setting, limit):
    original_limit = broadcast_limit(spark)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": setting}):
        assert broadcast_limit(spark) == limit
    assert broadcast_limit(spark) == original_limit


@pytest.mark.parametrize(
    "name", ["client_identity_groups", "owner_adjusted_tat", "unusual_inquiries"]
)
def test_query_retains_only_directories_referenced_by_result(spark, awkward_dir, name):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR))
    existing_dirs = set(checkpoint_dir.iterdir())
    result_df = discover_queries()[name](spark, awkward_dir)
    retained_dirs = {
        path.name for path in set(checkpoint_dir.iterdir()) - existing_dirs
    }
    assert retained_dirs == {
        file.split("/")[-2]
        for file in result_df.inputFiles()
        if checkpoint_dir.name in file
    }
    assert len(retained_dirs) <= 3 and result_df.collect()
