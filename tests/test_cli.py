"""End-to-end tests that run every CLI command against a small data lake."""

import json
import shlex
import shutil
from datetime import datetime
from pathlib import Path

import pytest

from tarn.cli import COMMANDS, main
from tarn.operators.alarms import FAILED_TASKS
from tarn.queries import (
    ingest_sql,
    layers_sql,
    logs_sql,
    quality_sql,
    storage_sql,
    streams_sql,
    text_sql,
)
from tarn.sources.keyed_table import KeyedTable
from tarn.streaming.metrics import read_windows
from tests import brute_force
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_data_file_mtimes,
    read_log_messages,
    create_raw_df,
    run_sql,
)

FROM_COMPLETE_REVIEWS_SQL = (
    "FROM reviews WHERE review IS NOT NULL AND sentiment IS NOT NULL"
)
FEATURE_SETS_SQL = "SELECT unnest(['htf', 'tfidf', 'w2v']) AS feature_set"
CSV_RECORDS_SQL = f"SELECT line_no, sentiment FROM ({ingest_sql.SINGLE_LINE_RECORDS})"
USABLE_RECORDS_SQL = (
    f"{CSV_RECORDS_SQL} WHERE review NOTNULL AND sentiment IN ('positive', 'negative')"
)

# Each scenario: (command lines to run in order, output table, reference SQL for a subset of its columns).
SCENARIOS = [
    (
        ["sentiment"],
        "curated/model_results",
        f"{FEATURE_SETS_SQL}, count(*) AS n_rows FROM ({USABLE_RECORDS_SQL})",
    ),
    (
        ["features --csv-mode tolerant", "features"],
        "processed/features_w2v",
        USABLE_RECORDS_SQL,
    ),
    (
        ["ingest --csv-mode multi-line", "ingest"],
        "processed/csv_reviews",
        CSV_RECORDS_SQL,
    ),
    (
        ["process", "curate --parallel-fits 4"],
        "curated/model_results",
        f"{FEATURE_SETS_SQL}, count(*) AS n_rows {FROM_COMPLETE_REVIEWS_SQL} AND sentiment IN ('positive', 'negative')",
    ),
    (
        ["sentiment --vector-size 8 --classifiers naive_bayes"],
        "curated/model_results",
        f"{FEATURE_SETS_SQL}, 'naive_bayes' AS classifier",
    ),
    (
        ["train", "score", "stream-score"],
        "curated/live_predictions",
        "SELECT record_id, sentiment FROM reviews WHERE review IS NOT NULL",
    ),
    (
        ["merge-reviews --until 2024-02-01T03:00", "merge-reviews"],
        "processed/current_reviews",
        layers_sql.CURRENT_REVIEWS,
    ),
    (
        ["merge-people --source {lake}/raw/people --load-no 1"],
        "processed/current_people",
        "SELECT person_id, max(revision) AS revision FROM people GROUP BY 1",
    ),
    (
        ["merge-vocabulary --source {lake}/raw/reviews --load-no 1"],
        "curated/vocabulary",
        f"SELECT term, df FROM ({text_sql.VOCABULARY})",
    ),
    (
        ["partition", "partition --days 2024-02-08 2024-02-14"],
        "raw/reviews_by_date",
        "FROM reviews",
    ),
    *(
        (
            [
                f"partition --by {partition_by}",
                f"process --source {{lake}}/raw/reviews_by_{partition_by} --days 2024-01-01 2024-01-31",
            ],
            "processed/reviews",
            f"FROM ({layers_sql.PROCESSED_REVIEWS}) WHERE month(landed_on) = 1",
        )
        for partition_by in ("date", "landing")
    ),
    (
        ["report daily_quality_report --output {lake}/quality"],
        "quality",
        quality_sql.DAILY_QUALITY,
    ),
    (["crawl"], "catalog/partitions", ingest_sql.LISTED_PARTITIONS),
    (
        ["mask", "crawl"],
        "catalog/processed_columns",
        "SELECT 'people' AS table_name, column_name FROM (DESCRIBE people)",
    ),
    (
        ["lifecycle --as-of 2024-03-04"],
        "catalog/listing",
        f"SELECT * EXCLUDE moved FROM ({storage_sql.LISTING_AFTER_LIFECYCLE})",
    ),
    (["logs"], "processed/log_entries", logs_sql.ENTRIES),
    (
        ["feeds"],
        "processed/reviews_feed",
        "SELECT DISTINCT sequence_no FROM feed_records "
        "WHERE feed = 'reviews' AND try(json_type(payload)) = 'OBJECT'",
    ),
    (
        ["stream-process --files-per-batch 1"],
        "processed/live_reviews",
        layers_sql.PROCESSED_REVIEWS,
    ),
    (["stream-classes"], "curated/live_class_counts", streams_sql.CLASS_COUNTS),
    (
        [
            "stream-titles",
            "title-view --until 2024-03-01T03",
            "titles --output {lake}/out",
        ],
        "out",
        streams_sql.SERVED_TITLE_COUNTS,
    ),
    (
        ["stream-mask"],
        "processed/live_people",
        "SELECT sha256(email) AS email FROM people",
    ),
    (["stream-people"], "processed/live_current_people", streams_sql.CURRENT_PERSONS),
    (
        ["stream-feed"],
        "processed/feed_reviews",
        "SELECT DISTINCT sequence_no FROM feed_records WHERE feed = 'reviews' "
        "AND try(json_type(payload, 'review_id')) LIKE '%BIGINT' "
        "AND try(json_type(payload, 'review')) = 'VARCHAR'",
    ),
    (
        ["stream-silence"],
        "logs/silence_outbox",
        f"FROM ({streams_sql.SILENCE_CHANGES}) "
        "WHERE changed_at <= (SELECT max(landed_at) FROM reviews)",
    ),
]


@pytest.fixture
def tarn(spark, small_tables, lake):
    """Seed the lake's raw layer with the small tables and return a CLI runner for it."""
    for table_path in Path(small_tables).glob("*.parquet"):
        Path(lake.raw(table_path.stem)).mkdir(parents=True)
        shutil.copyfile(table_path, f"{lake.raw(table_path.stem)}/part-0.parquet")
    Path(lake.raw("review_csv")).mkdir()
    for file_id, lines in brute_force.read_csv_lines_by_file(small_tables).items():
        Path(lake.raw(f"review_csv/{file_id}.csv")).write_text(
            "\n".join(text for _, text in lines)
        )

    def run_command(command_line):
        name, *options = shlex.split(command_line.replace("{lake}", lake.base))
        assert main([name, lake.base, *options]) == 0

    return run_command


def test_every_command_is_covered():
    scenario_commands = {line.split()[0] for lines, _, _ in SCENARIOS for line in lines}
    tested_separately = {"mask", "alarms", "workflow", "sql", "reconcile", "history"}
    tested_separately |= {"stream-metrics", "stream-alarm"}
    assert scenario_commands | tested_separately == {
        command.name for command in COMMANDS
    }


@pytest.mark.parametrize(
    ("lines", "output", "sql"), SCENARIOS, ids=[case[1] for case in SCENARIOS]
)
def test_commands_write_expected_rows_and_log_runs(
    spark, tarn, small_tables, lake, lines, output, sql
):
    for line in lines:
        tarn(line)
    keyed_table = KeyedTable(spark, lake.folder(output))
    output_df = (
        keyed_table.read()
        if keyed_table.n_loads()
        else spark.read.parquet(lake.folder(output))
    )
    columns, expected = run_sql(small_tables, sql)
    assert expected
    assert_same_rows(output_df.select(columns), expected)
    assert read_log_messages(spark, lake).count("Run finished") == len(lines)


def test_history_includes_run_metrics(spark, tarn, lake):
    tarn("process")
    tarn("history --output {lake}/history")
    history_df = spark.read.parquet(lake.folder("history"))
    assert (
        history_df.filter("job = 'process' AND line LIKE '% - rows_read: 250'").count()
        == 1
    )


def test_unordered_part_files_do_not_drop_metric_points(spark, sample_tables, lake):
    points_df = spark.read.parquet(f"{sample_tables}/metric_points.parquet")
    points_df.repartition(3).write.parquet(lake.raw("metric_points"))
    main(["stream-metrics", lake.base, "--files-per-batch", "1"])
    windows_df = read_windows(KeyedTable(spark, lake.curated("live_metric_windows")))
    assert_matches_sql(windows_df, sample_tables, streams_sql.ON_TIME_METRIC_WINDOWS)

    with pytest.raises(SystemExit):
        main(["stream-alarm", lake.base, "--files-per-batch", "1"])
    main(["stream-alarm", lake.base])
    columns, expected = run_sql(
        sample_tables,
        f"SELECT * EXCLUDE failed_tasks FROM ({streams_sql.FAILED_TASK_CHANGES}) "
        "WHERE period_start + INTERVAL 65 MINUTE <= (SELECT max(received_at) FROM metric_points)",
    )
    outbox_df = spark.read.parquet(lake.logs(f"live_alarm_outbox/{FAILED_TASKS.name}"))
    assert_same_rows(outbox_df.select(columns), expected)


def test_masking_preserves_undeclared_columns(spark, lake):
    # Synthetic personal data.
    people_df = spark.sql(
        "SELECT 'Recife' AS city, 1L AS person_id, '123.456.789-00' AS cpf"
    )
    people_df.write.parquet(lake.raw("people"))
    main(["mask", lake.base])
    masked_df = spark.read.parquet(lake.processed("people"))
    assert_same_rows(masked_df, [("Recife", 1, "***.***.789-**")])


def test_loads_masking_policy_and_salt_from_files(spark, tarn, lake):
    Path(lake.folder("policy.json")).write_text(json.dumps({"c_name": "nome"}))
    # Dummy salt for this test.
    Path(lake.folder("salt")).write_text("pepper\n")
    tarn("mask --table customer --policy {lake}/policy.json --salt-file {lake}/salt")
    expected_df = spark.read.parquet(lake.raw("customer")).selectExpr(
        "'ID_' || left(sha2('pepper' || c_name, 256), 16)"
    )
    assert_same_rows(
        spark.read.parquet(lake.processed("customer")).select("c_name"), expected_df
    )


def test_loads_alarm_definitions_from_file(spark, tarn, lake):
    alarm = {
        "name": "heap",
        "metric": "heapUsage",
        "statistic": "mean",
        "period_seconds": 60,
    }
    alarm |= {"comparison": ">", "threshold": 0}
    Path(lake.folder("a.json")).write_text(json.dumps([alarm]))
    tarn("alarms --alarms {lake}/a.json")
    outbox_df = spark.read.parquet(lake.logs("alarm_outbox"))
    assert_same_rows(outbox_df.select("alarm_name").distinct(), [("heap",)])


def test_loads_retention_rules_from_file(spark, tarn, lake):
    rules = [{"prefix": "curated/", "min_age_days": 7, "action": "EXPIRE"}]
    Path(lake.folder("rules.json")).write_text(json.dumps(rules))
    tarn("lifecycle --as-of 2024-03-04 --rules {lake}/rules.json")
    manifest_df = spark.read.parquet(lake.logs("lifecycle_manifest"))
    actions_df = manifest_df.selectExpr("left(object_key, 8)", "action").distinct()
    assert_same_rows(actions_df, [("curated/", "EXPIRE")])


def test_commands_share_layer_published_by_workflow(spark, tarn, lake):
    def append_raw_review(day):
        review = {"record_id": -day, "landed_at": datetime(2025, 1, day)}
        review |= {"review": "", "sentiment": ""}
        create_raw_df(spark, "reviews", [review]).write.mode("append").parquet(
            lake.raw("reviews")
        )
        return f"--days 2025-01-0{day} 2025-01-0{day}"

    tarn("workflow --run-no 1")
    tarn(f"process {append_raw_review(1)}")
    mtimes_before = get_data_file_mtimes(lake.folder("processed"))
    tarn(f"workflow --run-no 2 --classifiers naive_bayes {append_raw_review(2)}")
    written_files = (
        get_data_file_mtimes(lake.folder("processed")).items() - mtimes_before.items()
    )
    assert {
        path.parent.name for path, _ in written_files if "_labels" not in path.parts
    } == {"day=2"}

    tarn("reconcile")
    tables = (
        "raw_reviews",
        "curated_model_results",
        "processed_reviews WHERE year = 2025",
    )
    query = " UNION ALL ".join(f"SELECT count(*) AS n FROM {table}" for table in tables)
    tarn(f"sql '{query}' --database analysts --output {lake.folder('answer')}")
    assert_same_rows(spark.read.parquet(lake.folder("answer")), [(252,), (3,), (2,)])


def test_reconciliation_fails_on_duplicate_file(tarn, lake):
    tarn("process")
    tarn("reconcile")
    part_file = min(get_data_file_mtimes(lake.processed("reviews/year=2024")))
    shutil.copyfile(part_file, part_file.with_name("part-copy.parquet"))
    with pytest.raises(RuntimeError, match="disagree on 1 landing"):
        tarn("reconcile")


def test_workflow_fails_without_input(spark, lake):
    with pytest.raises(RuntimeError, match="Run 1 failed"):
        main(["workflow", lake.base, "--run-no", "1"])
