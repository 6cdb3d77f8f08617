"""Tests for CSV readers and schema crawlers. All malformed lines and messages are synthetic."""

import gzip
import re
import time
from collections import Counter, defaultdict

import pytest

from tarn.operators.csv_records import (
    MAX_REPAIRED_FIELDS,
    CsvMode,
    read_csv_lines,
    parse_review_records,
)
from tarn.operators.discovery import infer_feed_schemas
from tarn.plans.crawls import crawl_feeds
from tarn.plans.ingest import land_csv_folder, land_csv_lines
from tarn.queries import ingest
from tarn.session import session_settings
from tarn.sources import scratch
from tarn.sources.keyed_table import KeyedTable
from tarn.sources.tables import read_table
from tarn.sources.text_files import read_lines, read_review_csv
from tests import brute_force
from tests.support import (
    assert_same_rows,
    read_log_messages,
    get_physical_plan,
    create_raw_df,
    read_table_rows,
)


def test_multi_line_reader_matches_reference_parser(spark, tables):
    expected = [
        (file_id, *record)
        for file_id, lines in brute_force.read_csv_lines_by_file(tables).items()
        for record in brute_force.parse_multiline_records(lines)
    ]
    assert any(n_lines > 1 for _, _, n_lines, _, _ in expected)
    assert_same_rows(ingest.csv_multiline_ingest(spark, tables), expected)


@pytest.mark.parametrize("mode", CsvMode)
def test_every_non_empty_line_is_landed_or_quarantined(
    spark, awkward_tables, lake, log, mode
):
    lines_df = read_table(spark, awkward_tables, "review_lines")
    landed_df = land_csv_lines(
        lines_df, lake.processed("t"), lake.quarantine("t"), log, mode
    )
    lines_by_file = brute_force.read_csv_lines_by_file(awkward_tables)
    covered_lines = []
    for row in landed_df.collect() + spark.read.parquet(lake.quarantine("t")).collect():
        remaining_lines = [
            line for line in lines_by_file[row.file_id] if line[0] >= row.line_no
        ]
        covered_lines += [
            (row.file_id, line_no) for line_no, _ in remaining_lines[: row.n_lines]
        ]
    data_lines = {
        (file_id, line_no)
        for file_id, lines in lines_by_file.items()
        for line_no, text in lines[1:]
        if text
    }
    assert len(covered_lines) == len(set(covered_lines))
    assert data_lines <= set(covered_lines)


def test_folder_reader_quarantines_with_raw_text_and_reason(spark, tmp_path, lake, log):
    source_dir = tmp_path / "csv"
    source_dir.mkdir()
    (source_dir / "a.csv").write_bytes(
        b'\xef\xbb\xbfReview,Sentiment\r\n"two\r\nlines",positive\r\n'
        b'a,b,c\r\n"x"y,z\r\nlost,negative'
    )
    (source_dir / "b.csv").write_text("sentiment,review\npositive,swapped\n")
    landed_df = land_csv_folder(
        spark,
        str(source_dir),
        lake.processed("t"),
        lake.quarantine("t"),
        log,
        CsvMode.MULTI_LINE,
    )
    assert_same_rows(landed_df.drop("file_id"), [(2, 2, "two\nlines", "positive")])
    assert_same_rows(
        spark.read.parquet(lake.quarantine("t")).select(
            "line_no", "raw_text", "reason"
        ),
        [
            (4, "a,b,c", "wrong_field_count"),
            (5, '"x"y,z', "bad_quoting"),
            (6, "lost,negative", "after_bad_quoting"),
            (1, "sentiment,review", "bad_header"),
            (2, "positive,swapped", "bad_header"),
        ],
    )


def test_tolerant_ingest_matches_spark_csv_reader(spark, tables, tmp_path):
    for file_id, ((_, header), *lines) in brute_force.read_csv_lines_by_file(
        tables
    ).items():
        if header.removeprefix("\ufeff").encode().lower() == b"review,sentiment":
            content = "\n".join([header, *(text for _, text in lines)])
            (tmp_path / f"{file_id}.csv").write_text(content, encoding="utf-8")
    tolerant_df = ingest.csv_tolerant_ingest(spark, tables)
    assert_same_rows(
        tolerant_df.select("review", "sentiment"), read_review_csv(spark, str(tmp_path))
    )
    valid_df = tolerant_df.filter("repaired IS NULL").select("file_id", "line_no")
    assert_same_rows(
        valid_df, ingest.csv_review_ingest(spark, tables).select("file_id", "line_no")
    )
    assert valid_df.count() < tolerant_df.count()


def test_line_exceeding_max_repaired_fields_is_quarantined(spark, lake, log):
    texts = [
        "review,sentiment",
        *("a," * (MAX_REPAIRED_FIELDS + offset) + "a" for offset in (-1, 0)),
    ]
    rows = [
        {"file_id": 1, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(texts)
    ]
    lines_df = create_raw_df(spark, "review_lines", rows)
    landed_df = land_csv_lines(
        lines_df, lake.processed("t"), lake.quarantine("t"), log, CsvMode.TOLERANT
    )
    assert_same_rows(landed_df.select("line_no", "review"), [(1, "a")])
    assert_same_rows(spark.read.parquet(lake.quarantine("t")).select("line_no"), [(2,)])


def test_quoted_commas_do_not_count_toward_field_limit(spark, lake, log):
    review = "a," * (2 * MAX_REPAIRED_FIELDS)
    texts = ["review,sentiment", f'"{review}",positive,extra', f'"{review}']
    rows = [
        {"file_id": 1, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(texts)
    ]
    lines_df = create_raw_df(spark, "review_lines", rows)
    landed_df = land_csv_lines(
        lines_df, lake.processed("t"), lake.quarantine("t"), log, CsvMode.TOLERANT
    )
    assert_same_rows(
        landed_df.select("review", "sentiment"), [(review, "positive"), (review, None)]
    )


def test_files_are_validated_once_without_shuffling_text(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(scratch, "TINY_TABLE_BYTES", 0)
    for file_no in range(3):
        (tmp_path / f"{file_no}.csv").write_text(
            "review,sentiment\n" + "fine,positive\nbad\n" * 99
        )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for output_df in parse_review_records(
            read_csv_lines(spark, str(tmp_path)), CsvMode.SINGLE_LINE
        ):
            assert not re.search(
                r"\bExchange|RLIKE|FileScan text", get_physical_plan(output_df)
            )
            assert output_df.count() == 3 * 99


def test_read_review_csv_validates_header_and_supports_multiline(spark, tmp_path):
    (tmp_path / "a.csv").write_text('review,sentiment\n"two\n""lines""",positive\n')
    records_df = read_review_csv(spark, str(tmp_path), multiline=True)
    assert_same_rows(records_df, [('two\n"lines"', "positive")])
    (tmp_path / "b.csv").write_text("sentiment,review\npositive,swapped\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_review_csv(spark, str(tmp_path)).collect()


def test_daily_feed_deliveries_match_reference_counts(spark, tables):
    counts_by_feed_day = defaultdict(Counter)
    for row in read_table_rows(tables, "feed_records"):
        is_malformed = brute_force.parse_json_object(row["payload"]) is None
        counts_by_feed_day[row["feed"], row["arrived_at"].date()][
            row["sequence_no"], is_malformed
        ] += 1
    expected = [
        (
            *feed_day,
            len(counts),
            counts.total() - len(counts),
            sum(malformed for _, malformed in counts),
        )
        for feed_day, counts in counts_by_feed_day.items()
    ]
    assert_same_rows(ingest.feed_delivery_daily(spark, tables), expected)


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    content = "".join(f"line {line_no}\n" for line_no in range(1, 2_001))
    (tmp_path / "large.csv").write_text(content)
    (tmp_path / "day=1").mkdir()
    (tmp_path / "day=1" / "packed.csv.gz").write_bytes(gzip.compress(content.encode()))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        assert spark.read.text(str(tmp_path / "large.csv")).rdd.getNumPartitions() > 10
        lines_df = read_lines(spark, str(tmp_path))
    rows = lines_df.collect()
    filtered_rows = lines_df.filter("line_text LIKE '%7'").collect()
    assert {row.file_id for row in rows} == {"large.csv", "day=1/packed.csv.gz"}
    assert (len(rows), len(filtered_rows)) == (4_000, 400)
    assert all(row.line_text == f"line {row.line_no}" for row in rows + filtered_rows)


def test_feed_crawl_matches_reference_json_parser(spark, tables):
    observed_types = defaultdict(set)
    for row in read_table_rows(tables, "feed_records"):
        for name, value in (
            brute_force.parse_json_object(row["payload"]) or {}
        ).items():
            observed_types[row["feed"], name] |= {
                brute_force.infer_json_type(value)
            } - {None}
    catalog_types = {
        (row["feed"], row["column_name"]): row["data_type"]
        for row in read_table_rows(tables, "catalog_columns")
    }
    expected = [
        (*key, old_type, old_type, "missing")
        for key, old_type in catalog_types.items()
        if key not in observed_types
    ]
    for key, types in observed_types.items():
        widened_type = "double" if types == {"bigint", "double"} else "string"
        old_type, new_type = catalog_types.get(key), (
            min(types) if len(types) == 1 else widened_type
        )
        change_kind = (
            "added"
            if old_type is None
            else "unchanged" if old_type == new_type else "changed"
        )
        expected.append((*key, old_type, new_type, change_kind))
    assert_same_rows(ingest.catalog_crawl_job(spark, tables), expected)


def test_schema_inference_on_wide_payload_finishes_within_time_limit(spark):
    fields = [
        f'"f{field_no}": {value}' for value in ("true", 1) for field_no in range(30_000)
    ]
    payload = "{" + ",".join(fields) + "}"
    records_df = create_raw_df(
        spark, "feed_records", [{"feed": "f", "payload": payload}]
    )
    start_time = time.monotonic()
    assert_same_rows(
        infer_feed_schemas(records_df).groupBy("data_type").count(),
        [("bigint", 30_000)],
    )
    assert time.monotonic() - start_time < 40


def test_crawl_is_idempotent_and_retains_missing_columns(spark, lake, log):
    records_df = create_raw_df(
        spark, "feed_records", [{"feed": "f", "payload": '{"a": 1.5, "b": []}'}]
    )
    catalog_df = create_raw_df(
        spark,
        "catalog_columns",
        [
            {"feed": "f", "column_name": name, "data_type": "bigint"}
            for name in ("a", "gone")
        ],
    )
    expected = [("f", "a", "double"), ("f", "b", "array"), ("f", "gone", "bigint")]
    for expected_kinds in ({"changed", "added", "missing"}, {"unchanged", "missing"}):
        changes_df = crawl_feeds(records_df, lake, log, catalog_df)
        assert {row.change_kind for row in changes_df.collect()} == expected_kinds
        assert_same_rows(
            KeyedTable(spark, lake.catalog("feed_columns")).read(), expected
        )
    assert "Column gone of feed f is missing and was kept" in read_log_messages(
        spark, lake, log
    )
