"""Test source file reads, the table store and the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, raise_error

from ledgerlake import Ledger, TableStore
from ledgerlake.sources.ledger import FILE_OPTIONS
from ledgerlake.sources.scratch import (
    IterationCheckpoint,
    keeping_result,
    materialize,
    get_checkpoint_folder,
)
from ledgerlake.sources.store import TableLayout, Merge
from tests.support import assert_same_rows, collect_tuples


@pytest.mark.parametrize("file_format", FILE_OPTIONS)
@pytest.mark.parametrize("table", ["bank_users", "bank_transactions", "load_rows"])
def test_values_round_trip_in_each_file_format(
    spark, awkward, tmp_path, table, file_format
):
    original_df = Ledger(spark, awkward).table(table)
    original_df.write.options(**FILE_OPTIONS[file_format]).save(
        f"{tmp_path}/{table}.{file_format}", file_format
    )
    assert_same_rows(
        Ledger(spark, tmp_path, file_format=file_format).table(table), original_df
    )


def test_ledger_without_folder_reports_missing_table_name(spark):
    with pytest.raises(LookupError, match="bank_cards"):
        Ledger(spark).table("bank_cards")


def test_failed_write_aborts_entire_commit(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    with pytest.raises(Exception, match="made-up failure"), store.change() as change:
        change.append("sound", spark.range(3))
        change.append(
            "broken", spark.range(3).filter(raise_error("made-up failure").isNull())
        )
        change.record("job", 1)
    reopened = TableStore(spark, tmp_path)
    assert reopened.tables() == [] and reopened.progress("job") is None


def test_reader_keeps_snapshot_when_table_is_replaced(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    with store.change() as change:
        change.append("numbers", spark.range(3))
    snapshot_df = store.read("numbers")
    with store.change() as change:
        change.replace("numbers", snapshot_df.filter("id = 0"))
    assert (snapshot_df.count(), store.read("numbers").count()) == (3, 1)
    (superseded,) = store.superseded_folders()
    assert all(
        superseded.removeprefix("file:") in path for path in snapshot_df.inputFiles()
    )


def test_rows_are_appended_by_column_name(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    for columns in (["1L AS a", "'x' AS b"], ["'y' AS b", "2 AS a"], ["3 AS a"]):
        with store.change() as change:
            change.append("pairs", spark.range(1).selectExpr(*columns))
    assert sorted(collect_tuples(store.read("pairs"))) == [
        (1, "x"),
        (2, "y"),
        (3, None),
    ]


@pytest.mark.parametrize("in_parts", [False, True])
def test_compaction_reduces_file_count_and_preserves_rows_and_partitions(
    spark, tmp_path, in_parts
):
    store = TableStore(spark, tmp_path)
    for start in (0, 10, 20):
        with store.change() as change:
            change.append(
                "numbers",
                spark.range(start, start + 10),
                col("id") % 2 if in_parts else None,
            )
    store.compact("numbers")
    assert len(store.read("numbers").inputFiles()) == 1 + in_parts
    assert_same_rows(store.read("numbers"), spark.range(30))
    assert_same_rows(store.read("numbers", ["0"]), spark.range(0, 30, 1 + in_parts))


def test_commit_cleans_up_only_its_own_scratch_tables(spark, tmp_path):
    existing_df = materialize(spark.range(3))
    with TableStore(spark, tmp_path).change() as change:
        (scratch_file,) = materialize(existing_df.coalesce(1)).inputFiles()
        change.append("numbers", existing_df)
    assert not Path(urlparse(scratch_file).path).exists()
    assert existing_df.count() == materialize(existing_df).count() == 3


def test_commit_from_stale_snapshot_is_rejected(spark, tmp_path):
    first_store = TableStore(spark, tmp_path)
    second_store = TableStore(spark, tmp_path)
    with first_store.change() as change:
        change.record("job", "first")
    with pytest.raises(FileExistsError), second_store.change() as change:
        change.record("job", "second")
    assert TableStore(spark, tmp_path).progress("job") == "first"


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        get_checkpoint_folder(spark).removeprefix("file:") in path for path in files
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(session)


def test_local_session_creates_and_reuses_default_checkpoint_dir():
    folders = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: folders[-1],
        setCheckpointDir=folders.append,
    )
    session = SimpleNamespace(conf={}, sparkContext=context)
    assert (
        get_checkpoint_folder(session) == get_checkpoint_folder(session)
        and Path(get_checkpoint_folder(session)).is_dir()
    )


def test_cleanup_retains_only_latest_checkpoint_then_final_result(spark):
    def files_exist(df):
        return all(Path(urlparse(path).path).exists() for path in df.inputFiles())

    with keeping_result(spark) as persist_result:
        checkpoint = IterationCheckpoint()
        first_df = checkpoint.advance(spark.range(3))
        second_df = checkpoint.advance(first_df.filter("id > 0"))
        assert not files_exist(first_df) and files_exist(second_df)
        result = persist_result(second_df)
    assert not files_exist(second_df) and result.count() == 2


def test_compaction_preserves_table_layout(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    with store.change() as change:
        change.arrange("numbers", TableLayout({"parity": "id % 2"}, ["id"]))
        change.append("numbers", spark.range(4))
    with store.change() as change:
        change.append("numbers", spark.range(4, 8))
    store.compact("numbers")
    df = TableStore(spark, tmp_path).read("numbers")
    assert sorted(collect_tuples(df)) == [(id, id % 2) for id in range(8)]
    assert sorted(path.split("/")[-2] for path in df.inputFiles()) == [
        "parity=0",
        "parity=1",
    ]


def test_compacting_small_increments_skips_large_folder(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    merge_spec = Merge(["id"], {"n": "sum(n)"})
    for row_count in (50_000, *[1] * 8):
        with store.change() as change:
            change.increment(
                "counts",
                spark.range(row_count, numPartitions=1).selectExpr("id", "1L AS n"),
                merge_spec,
            )
    store.fold_small_folders()
    assert (
        len(store.superseded_folders()) == 8
        and store.increments("counts").count() == 50_001
    )
    assert collect_tuples(store.read("counts").filter("n != 1")) == [(0, 9)]
