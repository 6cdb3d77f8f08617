"""Tests for batch job outputs in the data lake, including reruns and interrupted runs.

All personal data in these tests is synthetic.
"""

from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tarn.functions.reviews import review_date
from tarn.operators.alarms import NO_DATA, Alarm, find_sustained_breaches
from tarn.operators.masking import mask_columns
from tarn.operators.privacy import find_unmasked_cpf_keys
from tarn.operators.storage import EXPIRE, RetentionRule
from tarn.plans import incremental, layers, monitoring, retention
from tarn.queries import layers_sql, logs_sql
from tarn.session import session_settings, create_small_dataframe
from tarn.sources import files
from tarn.sources.keyed_table import KeyedTable
from tarn.sources.sinks import write_by_date
from tarn.sources.tables import read_table, resolve_table_path
from tests.support import (
    assert_same_rows,
    get_data_file_mtimes,
    read_log_messages,
    create_raw_df,
    run_sql,
)

MIDNIGHT = datetime(2024, 3, 4)
TODAY = MIDNIGHT.date()


def test_mask_columns_masks_in_place_and_reports_every_policy_entry(spark):
    schema = "CPF BIGINT, note STRING, `pay.day` DOUBLE"
    df = create_small_dataframe(spark, [(12345678900, "x", 7.5)], schema)
    messages = []
    policy = {"pay.day": "financeiro", "cpf": "cpf", "note": "rot13", "fax": "telefone"}
    masked_df = mask_columns(df, policy, report=messages.append)
    assert masked_df.columns == df.columns
    assert_same_rows(masked_df, [("***.***.789-**", "x", "1-100")])
    assert messages == [
        "Masked column pay.day as financeiro",
        "Masked column cpf as cpf",
        "Skipped column note: rot13 is no mask kind",
        "Skipped column fax: the table has no such column",
    ]


def test_find_unmasked_cpf_keys_omits_cpf_values(spark):
    cpfs = ["123.456.789-00", "123", None]
    people = [{"person_id": n, "revision": 1, "cpf": cpf} for n, cpf in enumerate(cpfs)]
    assert_same_rows(
        find_unmasked_cpf_keys(create_raw_df(spark, "people", people * 2)), [(1, 1)]
    )


def test_review_merge_handles_varying_cutoffs_reruns_and_interruption(
    spark, awkward_tables, lake, log, monkeypatch
):
    reviews_df = read_table(spark, awkward_tables, "reviews")
    table = KeyedTable(spark, lake.processed("t"))
    quarantine_path = lake.quarantine("t")

    def run_merge(cutoff):
        source_path = resolve_table_path(spark, awkward_tables, "reviews")
        target_path = lake.processed("t")
        incremental.merge_review_deliveries(
            spark, source_path, target_path, quarantine_path, log, cutoff
        )

    def raise_interrupted(*_):
        raise InterruptedError

    run_merge(datetime(2024, 1, 1))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "write_json", raise_interrupted)
        run_merge(datetime(2024, 3, 1))
    for cutoff in (
        datetime(2024, 2, 8),
        datetime(2024, 2, 8),
        datetime(2024, 1, 1),
        None,
        None,
    ):
        run_merge(cutoff)

    columns, expected = run_sql(awkward_tables, layers_sql.CURRENT_REVIEWS)
    assert_same_rows(table.read().select(columns), expected)
    quarantined_rows = spark.read.parquet(quarantine_path).collect()
    assert (
        len(quarantined_rows) + sum(row[-1] for row in expected) == reviews_df.count()
    )
    assert {"null review_id", "null review_id, review"} <= {
        row.reason for row in quarantined_rows
    }


def test_people_merge_logs_row_counts_and_skips_duplicate_loads(spark, lake, log):
    table = KeyedTable(spark, lake.processed("t"))
    loads = [
        (1, [(1, 2), (2, 1)]),
        (2, [(1, 1), (2, 3), (2, 2), (3, 1), (3, 1)]),
        (1, [(9, 9)]),
    ]
    for load_no, revisions in loads:
        rows = [
            {
                "person_id": person_id,
                "revision": revision,
                "salario": "7" if load_no == 1 else None,
            }
            for person_id, revision in revisions
        ]
        incremental.merge_people(
            create_raw_df(spark, "people", rows), table, load_no, log
        )

    assert_same_rows(
        table.read().select(
            "person_id", "revision", "salario", "inserted_load", "updated_load"
        ),
        [(1, 2, "1-100", 1, 1), (2, 3, None, 1, 2), (3, 1, None, 2, 2)],
    )
    count_messages = {"load 2 inserted: 1", "load 2 updated: 1", "load 2 ignored: 3"}
    assert count_messages | {"Load 1 was merged before"} <= set(
        read_log_messages(spark, lake, log)
    )


def test_vocabulary_merge_is_idempotent(spark, lake):
    table = KeyedTable(spark, lake.curated("t"))
    rows = [{"review": text, "sentiment": "positive"} for text in ("good good", "the")]
    for load_no in (1, 2, 2):
        incremental.merge_vocabulary(
            create_raw_df(spark, "reviews", rows), table, load_no, ["the"]
        )
    assert table.progress() == {"n_documents": 4}
    assert_same_rows(table.read(), [("good", 2, 4, 1)])


def test_backfill_rewrites_only_target_partition(spark, lake):
    rows = [
        {"record_id": n, "landed_at": datetime(2024, 2, 1 + n % 3)} for n in range(6)
    ]
    write_by_date(
        create_raw_df(spark, "reviews", rows[:3]), lake.raw("t"), review_date()
    )
    mtimes_before = get_data_file_mtimes(lake.raw("t"))
    day = date(2024, 2, 2)
    for _ in range(2):
        layer_df = layers.backfill_date_partitions(
            create_raw_df(spark, "reviews", rows), lake.raw("t"), day, day
        )
        assert sorted(row.record_id for row in layer_df.collect()) == [0, 1, 2, 4]
    changed_files = mtimes_before.items() ^ get_data_file_mtimes(lake.raw("t")).items()
    assert {path.parent.name for path, _ in changed_files} == {"day=2"}


def test_apply_lifecycle_is_idempotent(spark, lake):
    rules = [RetentionRule("tmp/", 5, "GLACIER"), RetentionRule("tmp/", 10, EXPIRE)]
    objects_df = create_raw_df(
        spark,
        "lake_objects",
        [
            {
                "object_id": age,
                "object_key": "tmp/x",
                "created_at": MIDNIGHT - timedelta(age),
            }
            for age in (4, 5, 10)
        ],
    )
    inventory_table = KeyedTable(spark, lake.catalog("t"))
    manifest_path = lake.logs("manifest")
    for _ in range(2):
        objects_df = retention.apply_lifecycle(
            objects_df, inventory_table, manifest_path, TODAY, rules
        )
        assert_same_rows(
            objects_df.select("object_id", "storage_class", "moved_on"),
            [(4, None, None), (5, "GLACIER", TODAY)],
        )
        actions_df = spark.read.parquet(manifest_path).select("object_id", "action")
        assert_same_rows(actions_df, [(5, "GLACIER"), (10, EXPIRE)])


def test_log_retention_deletes_expired_partitions_without_rewriting_others(spark):
    rows = [
        {"log_day": TODAY - timedelta(age), "line_no": age} for age in (-1, 29, 30, 400)
    ]
    retained_log = retention.RetainedLog(create_raw_df(spark, "log_lines", rows))
    log_dir = retained_log.path.removeprefix("file:")
    mtimes_before = get_data_file_mtimes(log_dir)
    for _ in range(2):
        retained_log.expire(TODAY)
        assert sorted(row.line_no for row in retained_log.read().collect()) == [-1, 29]
    assert (
        len(get_data_file_mtimes(log_dir)) == 2
        and get_data_file_mtimes(log_dir).items() <= mtimes_before.items()
    )


def test_rerun_appends_only_new_notifications(spark, lake):
    alarms = [Alarm("hot", "heat", "mean", 60, ">", 30, notify_recovery=True)]
    points = [
        {
            "resource_name": "r",
            "metric_name": "heat",
            "ts": datetime(2024, 1, 1, 0, minute),
        }
        | {"metric_value": value}
        for minute, value in enumerate([31.0, 40.0, 30.0])
    ]
    for n_points, expected_count in ((2, 1), (2, 1), (3, 2)):
        points_df = create_raw_df(spark, "metric_points", points[:n_points])
        outbox_df = monitoring.append_alarm_notifications(
            points_df, lake.logs("outbox"), alarms
        )
        assert outbox_df.count() == expected_count
    assert_same_rows(
        outbox_df.select("new_state", "observed"), [("ALARM", 31.0), ("OK", 30.0)]
    )


def test_sustained_breach_can_consist_of_periods_without_data(spark):
    points = [
        {
            "resource_name": "r",
            "metric_name": NO_DATA.metric,
            "ts": datetime(2024, 1, day),
        }
        | {"metric_value": 5.0}
        for day in (1, 3, 7)
    ]
    breaches_df = find_sustained_breaches(
        create_raw_df(spark, "metric_points", points), NO_DATA, n_periods=2
    )
    assert_same_rows(
        breaches_df, [("r", *(datetime(2024, 1, day) for day in (4, 6, 7)), 3, None)]
    )


def test_daily_logs_stay_sorted_across_part_files(spark, awkward_tables, lake):
    lines_df = read_table(spark, awkward_tables, "log_lines")
    multi_partition_config = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "12",
    }
    monitoring.write_daily_logs(lines_df, lake.logs("daily"))
    with session_settings(spark, multi_partition_config):
        monitoring.write_daily_logs(
            lines_df.filter("log_day < '2024-03-01'"), lake.logs("daily")
        )

    _, expected = run_sql(awkward_tables, logs_sql.MERGED_DAYS)
    part_files = sorted(Path(lake.logs("daily")).glob("*/part-*"))
    assert len(part_files) > 2 * len({name for name, _, _ in expected})
    written_text = "".join(
        part_file.read_text(encoding="utf-8") for part_file in part_files
    )
    assert written_text == "".join(f"{text}\n" for _, _, text in sorted(expected))
