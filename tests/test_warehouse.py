from pathlib import Path
from types import SimpleNamespace

import pytest

from linewright.sources.files import Location
from linewright.sources.scratch import (
    pin,
    create_scratch_folder,
    scratch_scope,
    temporary_pins,
)
from linewright.sources.warehouse import MissingOutput, Warehouse


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


def test_release_publishes_tables_atomically(spark, warehouse):
    with warehouse.release() as release:
        release.write_all({"a": spark.range(1), "b": spark.range(2)})
        assert release.read("b").count() == 2
        assert not warehouse.snapshot().outputs
    assert [warehouse.read(name).count() for name in "ab"] == [1, 2]


def test_failed_release_rolls_back_without_orphaned_files(spark, warehouse):
    warehouse.write("a", spark.range(1))
    with pytest.raises(ZeroDivisionError), warehouse.release() as release:
        release.withdraw("a")
        release.write("b", spark.range(2))
        raise ZeroDivisionError
    assert warehouse.read("a").count() == 1
    assert warehouse.superseded() == []
    with pytest.raises(MissingOutput):
        warehouse.read("b")


def test_overwrite_preserves_existing_snapshots_and_unmanaged_files(
    spark, warehouse, tmp_path
):
    unmanaged_file = tmp_path / "a" / "mine" / "notes.txt"
    unmanaged_file.parent.mkdir(parents=True)
    unmanaged_file.write_text("keep")
    warehouse.write("a", spark.range(1))
    previous_snapshot = warehouse.snapshot()
    warehouse.write("a", spark.range(5))
    assert (previous_snapshot.read("a").count(), warehouse.read("a").count()) == (1, 5)
    assert warehouse.superseded() == previous_snapshot.paths("a")
    assert unmanaged_file.read_text() == "keep"


def test_concurrent_write_conflict_fails_later_commit(spark, warehouse):
    with pytest.raises(FileExistsError), warehouse.release() as stale_release:
        stale_release.write("a", spark.range(1))
        warehouse.write("a", spark.range(2))
    assert warehouse.read("a").count() == 2


def test_snapshot_resolves_latest_release_after_each_commit(warehouse):
    for index in range(20):
        with warehouse.release() as release:
            release.notes["number"] = index
        assert warehouse.snapshot().notes == {"number": index}


def test_repeated_appends_are_compacted(spark, warehouse, monkeypatch):
    monkeypatch.setattr("linewright.sources.warehouse.FOLDERS_PER_TIER", 2)
    for index in range(17):
        with warehouse.release() as release:
            release.append("log", spark.range(index, index + 1, 1, 1))
        assert len(release.paths("log")) == index.bit_count() + 1
    assert sorted(row.id for row in warehouse.read("log").collect()) == list(range(17))


def test_scratch_scope_removes_only_its_own_directories(spark):
    outer_dir = Location(spark, create_scratch_folder(spark))
    with scratch_scope(spark):
        scoped_dir = Location(spark, create_scratch_folder(spark))
        assert scoped_dir.exists()
    assert outer_dir.exists() and not scoped_dir.exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(sparkContext=cluster_context, conf={}))


def test_scratch_folder_uses_configured_checkpoint_dir(spark, tmp_path):
    session = SimpleNamespace(**vars(spark), sparkContext=spark.sparkContext)
    session.conf = {"spark.checkpoint.dir": str(tmp_path)}
    assert Path(create_scratch_folder(session)).parent == tmp_path


def test_pin_leaves_local_session_checkpoint_dir_unchanged(spark):
    original_dir = spark.sparkContext.getCheckpointDir()
    assert pin(spark.range(3)).count() == 3
    assert spark.sparkContext.getCheckpointDir() == original_dir


def test_temporary_pins_deletes_intermediates_and_keeps_result(spark):
    with temporary_pins(spark) as materialize_result:
        intermediate_df = pin(spark.range(3))
        result_df = materialize_result(intermediate_df.where("id > 0"))
    assert (
        result_df.count() == 2
        and not Location(spark, intermediate_df.inputFiles()[0]).exists()
    )
