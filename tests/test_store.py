"""Tests for the table store: commits are atomic and published files are immutable."""

from __future__ import annotations

import pytest

from tests.support import rows
from waybill.operators import merging
from waybill.operators.merging import (
    register_unseen_rows,
    overwrite_by_id_range,
    find_affected_id_partitions,
)


def test_transaction_publishes_tables_atomically(spark, store):
    with store.draft() as txn:
        txn.replace({"a": spark.range(1), "b": spark.range(2)})
        assert rows(txn.read("a")) == [(0,)]
        assert "a" not in store.current()
    assert (
        store.current().version,
        store.read("a").count(),
        store.read("b").count(),
    ) == (1, 1, 2)


def test_failed_write_leaves_existing_tables_unchanged(spark, store):
    store.replace({"a": spark.range(1), "b": spark.range(1)})
    failing_df = spark.range(100).selectExpr(
        "IF(id = 99, raise_error('disk full'), id) AS id"
    )
    with pytest.raises(Exception, match="disk full"):
        store.replace({"a": spark.range(5), "b": failing_df})
    assert rows(store.read("a")) == rows(store.read("b")) == [(0,)]


def test_old_snapshot_stays_readable_and_replaced_folders_are_listed_as_stale(
    spark, store
):
    store.replace({"a": spark.range(1)})
    old_snapshot = store.current()
    store.replace({"a": spark.range(5, 6)})
    assert (rows(old_snapshot.read("a")), rows(store.read("a"))) == ([(0,)], [(5,)])
    assert store.stale_folders() == old_snapshot.folders("a")


def test_second_concurrent_commit_fails(spark, store):
    with pytest.raises(FileExistsError), store.draft() as slow_txn:
        slow_txn.replace({"a": spark.range(1)})
        store.replace({"a": spark.range(7, 8)})
    assert rows(store.read("a")) == [(7,)]


def test_append_preserves_existing_files_and_validates_columns(spark, store):
    store.replace({"a": spark.range(1).selectExpr("id", "'x' AS name")})
    folders_before = store.current().folders("a")
    with store.draft() as txn:
        txn.append({"a": spark.range(1, 2).selectExpr("'y' AS name", "id")})
        with pytest.raises(ValueError, match="holds"):
            txn.append({"a": spark.range(1)})
    assert rows(store.read("a")) == [(0, "x"), (1, "y")]
    assert store.current().folders("a")[:1] == folders_before


def test_missing_and_empty_tables_have_no_rows(spark, store):
    with store.draft() as txn:
        txn.create("created", spark.range(1).schema)
        txn.replace({"written": spark.range(0), "full": spark.range(1)})
        txn.create("full", spark.range(1).schema)
    snapshot = store.current()
    assert [
        snapshot.has_rows(name) for name in ("absent", "created", "written", "full")
    ] == [False, False, False, True]
    with pytest.raises(LookupError):
        snapshot.read("absent")


def merge(store, batch_df) -> int:
    """Add the batch to table ``t`` and return the number of existing rows that were rewritten."""
    with store.draft() as txn:
        partitions = find_affected_id_partitions(txn, "t", batch_df, "id")
        existing_df = partitions.read()
        partitions.rewrite(existing_df.union(batch_df))
    return existing_df.count()


def test_merge_rewrites_only_affected_id_partitions(spark, store, monkeypatch):
    monkeypatch.setattr(merging, "ROWS_PER_PART", 100)
    with store.draft() as txn:
        overwrite_by_id_range(txn, "t", spark.range(5000, 5950), "id", at_most=950)
    folders_before = set(store.current().folders("t"))
    assert merge(store, spark.range(5950, 6010)) == 50
    replaced_folders = folders_before - set(store.current().folders("t"))
    assert (len(folders_before), len(replaced_folders)) == (10, 1)
    assert set(store.stale_folders()) == replaced_folders
    assert rows(store.read("t")) == rows(spark.range(5000, 6010))


def test_partition_count_grows_with_row_count_not_id_sparsity(
    spark, store, monkeypatch
):
    monkeypatch.setattr(merging, "ROWS_PER_PART", 100)
    sparse_ids_df = spark.range(60).selectExpr("xxhash64(id) AS id")
    assert (merge(store, sparse_ids_df), len(store.current().folders("t"))) == (0, 1)
    assert (merge(store, spark.range(300)), len(store.current().folders("t"))) == (
        60,
        4,
    )
    assert merge(store, spark.range(300, 310)) < 30
    assert rows(store.read("t")) == rows(sparse_ids_df.union(spark.range(310)))


def test_duplicate_of_old_row_reads_its_partition_without_rewriting_it(
    spark, store, monkeypatch
):
    monkeypatch.setattr(merging, "ROWS_PER_PART", 100)
    with store.draft() as txn:
        register_unseen_rows(txn, "seen", spark.range(950), ["id"])
    folders_before = set(store.current().folders("seen"))
    read_counts = []

    def counting_unseen(batch, history, on, original_unseen=merging.unseen):
        read_counts.append(history.count())
        return original_unseen(batch, history, on)

    monkeypatch.setattr(merging, "unseen", counting_unseen)
    with store.draft() as txn:
        assert rows(
            register_unseen_rows(txn, "seen", spark.range(3, 960, 947), ["id"])
        ) == [(950,)]
    assert (
        read_counts == [150]
        and len(folders_before - set(store.current().folders("seen"))) == 1
    )


def test_compaction_limits_folder_count_of_appended_table(spark, store, monkeypatch):
    monkeypatch.setattr("waybill.sources.store.FOLDERS_PER_MERGE", 3)
    folder_counts = []
    for batch_id in range(11):
        with store.draft() as txn:
            txn.append({"t": spark.range(batch_id, batch_id + 1, 1, 1)})
            txn.note_table("t", "last", batch_id)
            txn.compact("t")
        folder_counts.append(len(store.current().folders("t")))
        assert (store.current().version, store.current().table_note("t", "last")) == (
            batch_id + 1,
            batch_id,
        )
    assert folder_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2, 3] and rows(
        store.read("t")
    ) == rows(spark.range(11))
