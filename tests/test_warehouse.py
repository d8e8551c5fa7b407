"""Tests for atomic table publishing and scratch storage."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col

from stockledger.sources.scratch import materialize, new_scratch_path, scratch_space
from stockledger.sources.warehouse import (
    PublishConflict,
    Warehouse,
    rebalance_by_partition,
)
from tests.support import rows


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "ware house"))


def publish(warehouse, ids, replaced=lambda partition: True):
    """Publish the given IDs to the numbers table, with one partition per ID."""
    df = warehouse.spark.range(5).filter(col("id").isin(ids))
    with warehouse.draft() as draft:
        draft.replace_parts("numbers", rebalance_by_partition(df, col("id")), replaced)
        return draft.publish()


def test_overwrite_clears_replaced_partitions_and_keeps_older_releases_readable(
    warehouse,
):
    first_release = publish(warehouse, [1, 2, 3])
    publish(warehouse, [4], replaced=lambda partition: partition >= "2")
    assert rows(warehouse.current().read("numbers")) == [(1,), (4,)]
    assert rows(first_release.read("numbers")) == [(1,), (2,), (3,)]
    assert [Path(folder).name for folder in warehouse.unused_folders()] == [
        "part=2",
        "part=3",
    ]


def test_failed_draft_publishes_nothing_and_deletes_its_files(spark, warehouse):
    with pytest.raises(ZeroDivisionError), warehouse.draft() as draft:
        draft.replace("numbers", spark.range(3))
        raise ZeroDivisionError
    assert warehouse.files.matching("*/*") == []
    with pytest.raises(LookupError):
        warehouse.current().read("numbers")


def test_concurrent_publish_rejects_stale_draft(spark, warehouse):
    with pytest.raises(PublishConflict), warehouse.draft() as stale_draft:
        stale_draft.replace("numbers", spark.range(3))
        assert warehouse.unused_folders() == []
        publish(warehouse, [4])
        stale_draft.publish()
    assert rows(warehouse.current().read("numbers")) == [(4,)]
    assert len(warehouse.files.matching("runs/*")) == 1


def make_fake_cluster_session(conf):
    """Return a stub cluster session with only the attributes needed to resolve scratch paths."""
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_path_uses_shared_checkpoint_dir_on_cluster():
    folder = new_scratch_path(
        make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"}), "ranges"
    )
    assert folder.startswith("hdfs:///shared/ranges-")


def test_scratch_path_never_falls_back_to_local_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(
            make_fake_cluster_session(
                {"spark.sql.warehouse.dir": "file:/home/warehouse"}
            ),
            "ranges",
        )
    folder = new_scratch_path(
        make_fake_cluster_session({"spark.sql.warehouse.dir": "hdfs:///warehouse"}),
        "ranges",
    )
    assert folder.startswith("hdfs:///warehouse/scratch/ranges-")


def test_scratch_space_deletes_only_its_own_tables_on_exit(spark):
    outer_df = materialize(spark.range(2), "kept")
    with scratch_space(spark):
        scratch_files = materialize(spark.range(2), "passing").inputFiles()
    assert scratch_files and not any(
        Path(urlparse(uri).path).exists() for uri in scratch_files
    )
    assert outer_df.count() == 2
