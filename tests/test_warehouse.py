"""Test warehouse tables and scratch storage."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import assert_true, col

from storefront.sources import files, scratch
from storefront.sources import warehouse as warehouse_module
from storefront.sources.publication import Publication
from storefront.sources.warehouse import (
    ConcurrentWriteError,
    RowCountMismatchError,
    Table,
)
from tests.helpers import assert_same_rows, make_df, collect_rows, write_files


@pytest.fixture
def pairs(spark):
    return lambda *rows: make_df(spark, "id bigint, value string", rows)


def test_overwrite_replaces_and_append_adds_rows(warehouse, pairs):
    table = warehouse.table("t")
    assert not table.exists
    table.append(pairs((1, "gone")))
    table.overwrite(pairs((2, "a")))
    table.append(pairs((2, "a"), (3, "b")))
    assert_same_rows(collect_rows(warehouse.read("t")), [(2, "a"), (2, "a"), (3, "b")])
    assert len(table.superseded_folders()) == 1


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    warehouse.store("t", spark.range(3))
    failing_df = spark.range(100).filter(assert_true(col("id") < 99).isNull())
    with pytest.raises(Exception, match="is not true"):
        warehouse.store("t", failing_df)
    assert warehouse.read("t").count() == 3


def test_upsert_replaces_all_rows_with_matching_key(warehouse, pairs, monkeypatch):
    monkeypatch.setattr(warehouse_module, "MAX_PENDING_CHANGES", 4)
    table = warehouse.table("t")
    table.overwrite(
        pairs((1, "a"), (1, "b"), (2, "c"), (2, "c"), (None, "d"), (4, "e"))
    )
    table.upsert(pairs((1, "x"), (3, "y")), ["id"])
    deleted_keys_df = pairs((4, ""), (3, ""))
    table.upsert(
        pairs((None, "z"), (3, "p"), (3, "q")), ["id"], deleted_keys=deleted_keys_df
    )
    expected = [(1, "x"), (2, "c"), (2, "c"), (None, "z"), (3, "p"), (3, "q")]
    assert_same_rows(collect_rows(warehouse.read("t")), expected)

    table.upsert(pairs((4, "back")), ["id"])
    assert table.manifest.change == "compact"
    table.append(pairs((4, "more")))
    assert_same_rows(
        collect_rows(warehouse.read("t")), [*expected, (4, "back"), (4, "more")]
    )


def test_auto_compaction_preserves_rows_and_progress(warehouse, pairs, monkeypatch):
    monkeypatch.setattr(warehouse_module, "MAX_PENDING_CHANGES", 3)
    pending_counts = []
    for batch_id in range(7):
        table = warehouse.table("t")
        table.upsert(pairs((batch_id % 3, str(batch_id))), ["id"], progress=batch_id)
        pending_counts.append(len(table.manifest.upserts))
    assert pending_counts == [0, 1, 0, 1, 2, 0, 1]
    assert table.progress == 6
    assert_same_rows(collect_rows(table.read()), [(0, "6"), (1, "4"), (2, "5")])
    assert_same_rows(
        collect_rows(table.changed_since(1)), [(0, "0"), (0, "6"), (1, "4"), (2, "5")]
    )


def test_small_upsert_does_not_read_or_rewrite_unaffected_partitions(
    spark, tmp_path, pairs
):
    table = Table(spark, str(tmp_path), lambda _: col("value"))
    table.append(pairs((1, "a"), (2, "b"), (3, "c"), (4, None)))
    initial_partitions = dict(table.manifest.partitions)
    table.upsert(pairs((1, "b")), ["id"])
    pruned_df = table.read_near(pairs((0, None)))
    assert [path.split("/")[-2] for path in pruned_df.inputFiles() if "=" in path] == [
        "partition=none"
    ]

    replaced_folders = initial_partitions.pop("a") + table.manifest.upserts
    table.compact()
    assert_same_rows(
        collect_rows(table.read()), [(1, "b"), (2, "b"), (3, "c"), (4, None)]
    )
    assert table.superseded_folders() == [
        f"{tmp_path}/{folder}" for folder in replaced_folders
    ]
    assert {
        value: folders[:1] for value, folders in table.manifest.partitions.items()
    } == initial_partitions


def test_expire_retains_current_data_drafts_and_files_from_other_runs(
    warehouse, pairs, monkeypatch
):
    table = warehouse.table("t")
    table.overwrite(pairs((1, "of another run")))
    monkeypatch.setattr(files, "_made_in_this_run", set())
    table.append(pairs((2, "of this run")))
    table.compact()
    draft = table.draft(pairs((3, "under way")))
    other_run_folder, current_run_folder = table.superseded_folders()

    assert warehouse.expire() == [other_run_folder]
    assert Path(other_run_folder).exists() and not Path(current_run_folder).exists()
    assert table.changed_since(1) is None
    table.append_draft(draft, pairs().schema)
    assert warehouse.read("t").count() == 3


def test_publication_keeps_one_complete_copy_at_target_path(
    spark, tmp_path, monkeypatch
):
    def publish(row_count, expected_count):
        publication.publish(
            "t", publication.draft(spark.range(row_count), expected_count)
        )

    publication = Publication(
        spark, write_files(tmp_path, {"theirs/a": "", "_superseded/b": ""})
    )
    publish(1, 1)
    monkeypatch.setattr(files, "_made_in_this_run", set())
    publish(2, 2)
    publish(3, 3)
    with pytest.raises(RowCountMismatchError):
        publish(4, 5)
    draft = publication.draft(spark.range(6))
    with pytest.raises(FileExistsError):
        publication.publish("theirs", draft)

    assert len(publication.superseded_folders()) == 2
    assert [spark.read.parquet(path).count() for path in publication.expire()] == [1]
    assert len(publication.superseded_folders()) == 1
    assert spark.read.parquet(f"{tmp_path}/t").count() == 3
    assert all(
        Path(tmp_path, name).exists() for name in ("theirs/a", "_superseded/b", draft)
    )


def test_table_opens_at_latest_version(warehouse, pairs):
    table = warehouse.table("t")
    schema = pairs().schema
    for version in range(1, 19):
        table.clone_from("elsewhere", schema)
        assert warehouse.table("t").version == version


def test_changed_since_returns_rows_changed_after_version(warehouse, pairs):
    table = warehouse.table("t")
    table.overwrite(pairs((1, "old"), (2, "kept")))
    table.append(pairs((3, "added")))
    assert collect_rows(table.changed_since(1)) == [(3, "added")]
    table.upsert(pairs((1, "new")), ["id"])
    assert_same_rows(collect_rows(table.changed_since(2)), [(1, "old"), (1, "new")])
    assert collect_rows(table.changed_since(3)) == []
    table.overwrite(pairs())
    assert table.changed_since(3) is None


def test_conflicting_concurrent_write_is_not_committed(warehouse, pairs):
    first_writer = warehouse.table("t")
    second_writer = warehouse.table("t")
    first_writer.append(pairs((1, "first")))
    with pytest.raises(ConcurrentWriteError):
        second_writer.append(pairs((2, "second")))
    assert collect_rows(warehouse.read("t")) == [(1, "first")]


def test_clone_does_not_modify_source(warehouse, pairs, tmp_path):
    source_dir = tmp_path / "source"
    pairs((1, "a")).write.parquet(str(source_dir))
    source_files = sorted(source_dir.iterdir())
    table = warehouse.table("t")
    table.clone_from(str(source_dir), pairs().schema)
    table.append(pairs((2, "b")))
    table.overwrite(table.read())
    assert_same_rows(collect_rows(table.read()), [(1, "a"), (2, "b")])
    assert sorted(source_dir.iterdir()) == source_files
    assert all(
        folder.startswith(table.location) for folder in table.superseded_folders()
    )


def test_scratch_scope_deletes_only_its_own_files(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        scoped_file = Path(
            urlparse(scratch.materialize(spark.range(3)).inputFiles()[0]).path
        )
        assert scoped_file.is_relative_to(
            urlparse(scratch.get_checkpoint_root(spark)).path
        )
    assert not scoped_file.exists()
    assert outer_df.count() == 3


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_root(
            SimpleNamespace(sparkContext=spark_context, conf={})
        )
