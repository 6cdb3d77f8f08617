"""Tests for keyed tables, sinks, scratch space, the catalog and the run log."""

import re
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_date

from tarn.session import session_settings, create_small_dataframe
from tarn.sources import files, keyed_table, scratch, tables
from tarn.sources.keyed_table import KeyedTable
from tarn.sources.run_log import RunLog, read_run_log
from tarn.sources.sinks import save_model, write_by_date, write_table
from tests.support import assert_same_rows, get_data_file_mtimes, get_physical_plan


def pairs(spark, rows):
    return create_small_dataframe(spark, rows, "key BIGINT, amount BIGINT")


def summed(rows):
    return rows.groupBy("key").agg(F.sum("amount").alias("amount"))


def test_upsert_keeps_latest_row_across_compactions(spark, lake, monkeypatch):
    monkeypatch.setattr(keyed_table, "MAX_FOLDERS", 3)
    table = KeyedTable(spark, lake.processed("t"))
    expected = {}
    for load_no in range(8):
        changes = {load_no: load_no, load_no // 2: None, 0: load_no}
        table.upsert(load_no, pairs(spark, changes.items()), ["key"])
        expected |= changes
        assert_same_rows(table.read(), expected.items())
        assert len({Path(path).parent for path in table.read().inputFiles()}) <= 3


def test_small_loads_are_compacted_without_rewriting_base_files(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MAX_FOLDERS", 3)
    table = KeyedTable(spark, lake.processed("t"))
    table.upsert(
        0, spark.range(50_000).selectExpr("id AS key", "0L AS amount"), ["key"]
    )
    base_files = set(table.read().inputFiles())
    for load_no in range(1, 6):
        table.merge(load_no, pairs(spark, [(7, 1), (-load_no, 1)]), ["key"], summed)

    reopened_table = KeyedTable(spark, lake.processed("t"))
    assert [reopened_table.has_load(load_no) for load_no in (-1, 0, 5, 6)] == [
        False,
        True,
        True,
        False,
    ]
    assert base_files < set(reopened_table.read().inputFiles())
    changed_df = reopened_table.read().filter("amount > 0")
    assert_same_rows(changed_df, [(7, 5), *((-load_no, 1) for load_no in range(1, 6))])
    active_dirs = {
        Path(path).parent.name for path in reopened_table.read().inputFiles()
    }
    superseded_dirs = {Path(path).name for path in reopened_table.superseded_folders()}
    assert len(active_dirs | superseded_dirs) == 6 and not active_dirs & superseded_dirs


def test_sinks_never_overwrite_unrelated_files(spark, lake):
    files.write_text(spark, f"{lake.raw('review_csv')}/a.csv", "review,sentiment\n")
    for target_path in (
        lake.base,
        lake.raw("review_csv"),
        f"{lake.raw('review_csv')}/a.csv",
    ):
        with pytest.raises(FileExistsError):
            write_table(pairs(spark, []), target_path)
        with pytest.raises(FileExistsError):
            save_model(spark, HashingTF(), target_path)
    assert files.list_names(spark, lake.raw("review_csv")) == ["a.csv"]


def test_merge_is_idempotent_for_out_of_order_loads(spark, lake):
    table = KeyedTable(spark, lake.processed("t"))
    for load_no in (11, 1, 11, 1):
        table.merge(
            load_no,
            summed(pairs(spark, [(1, 2), (1, 3)])),
            ["key"],
            summed,
            {"last": load_no},
        )
    assert_same_rows(table.read(), [(1, 10)])
    assert (table.n_loads(), table.progress()) == (2, {"last": 1})


def test_load_interrupted_before_commit_is_not_visible(spark, lake, monkeypatch):
    table = KeyedTable(spark, lake.processed("t"))
    table.merge(1, pairs(spark, [(1, 1)]), ["key"], summed)

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "write_json", raise_interrupted)
        table.merge(2, pairs(spark, [(1, 5)]), ["key"], summed)
    assert_same_rows(table.read(), [(1, 1)])
    table.merge(2, pairs(spark, [(1, 5)]), ["key"], summed)
    assert_same_rows(table.read(), [(1, 6)])


def test_read_date_range_prunes_partitions(spark, lake):
    df = create_small_dataframe(
        spark, [(date(2024, 1, day),) for day in (1, 2, 3)], "posted DATE"
    )
    for _ in range(2):
        assert write_by_date(df, lake.raw("t"), col("posted")).count() == 3
    single_day_df = tables.read_date_range(
        spark, lake.raw("t"), date(2024, 1, 2), date(2024, 1, 2)
    )
    assert re.search(
        r"PartitionFilters: \[[^\]]*make_date", get_physical_plan(single_day_df)
    )
    assert_same_rows(single_day_df, [(date(2024, 1, 2), 2024, 1, 2)])


def test_write_by_date_rejects_partition_column_collision(spark, lake):
    with pytest.raises(ValueError, match="year"):
        write_by_date(spark.range(1).toDF("Year"), lake.raw("t"), current_date())


def test_oversized_stop_word_list_is_rejected(spark, monkeypatch):
    monkeypatch.setattr(tables, "MAX_STOP_WORDS", 2)
    with pytest.raises(ValueError, match="at most 2"):
        tables.stop_list(spark.range(3).select(col("id").cast("string").alias("word")))


def test_staging_uses_configured_scratch_directory(spark, tmp_path):
    settings = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with session_settings(spark, settings):
        with session_settings(spark, {scratch.SHARED_FOLDER_SETTING: str(tmp_path)}):
            staged_df = scratch.stage(spark.range(3), "test")
    assert staged_df.count() == 3 and get_data_file_mtimes(tmp_path)


def test_checkpoint_is_marked_for_deletion_on_exit(spark):
    checkpointed_df = scratch.checkpoint(spark.range(3))
    checkpoint_path = (
        checkpointed_df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    )
    fs, hadoop_path = files.get_fs_and_path(spark, checkpoint_path)
    assert fs.cancelDeleteOnExit(hadoop_path) and fs.deleteOnExit(hadoop_path)


def test_cluster_requires_shared_checkpoint_directory():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_scratch_folder_remove_prevents_path_traversal(spark):
    folder, sibling_folder = (scratch.ScratchFolder(spark, "test") for _ in range(2))
    folder.remove({f"../{sibling_folder.path.rpartition('/')[2]}", "", "."})
    assert files.exists(spark, sibling_folder.path) and files.exists(spark, folder.path)


def test_run_log_is_append_only(spark, lake):
    with RunLog(spark, lake.run_log, "first") as log:
        log.count("rows_read", 3)
        schema = "scope STRING, measure STRING, amount BIGINT"
        log.append_counts(
            create_small_dataframe(spark, [("csv", "positive", 0)], schema)
        )
    first_run_entries = read_run_log(spark, lake.run_log).collect()
    with RunLog(spark, lake.run_log, "second"):
        pass

    entries = read_run_log(spark, lake.run_log).collect()
    assert set(first_run_entries) < set(entries) and len(entries) == 6
    assert {"rows_read: 3", "csv positive: 0"} <= {
        entry.message for entry in first_run_entries
    }
    for entry in entries:
        assert (
            isinstance(entry.logged_at, datetime)
            and entry.log_day == entry.logged_at.date()
        )
        assert entry.line == f"[{entry.logged_at:%Y-%m-%d %H:%M:%S}] - {entry.message}"
