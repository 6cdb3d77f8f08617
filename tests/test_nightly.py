"""Tests that nightly jobs prune date partitions without losing rows. Personal data is synthetic."""

import shutil
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from tarn.functions.reviews import landed_on, review_date
from tarn.plans.incremental import merge_review_deliveries
from tarn.sources.sinks import write_by_date
from tarn.sources.tables import NOT_BY_LANDING_DAY_MARKER, read_by_landing_date
from tests.support import (
    assert_same_rows,
    get_data_file_mtimes,
    create_raw_df,
    corrupt_files,
)


def make_january_range(start_day, end_day=None):
    return date(2024, 1, start_day), date(2024, 1, end_day or start_day)


def make_review(record_id, day, hour=0, **overrides):
    landed_at = datetime(2024, 1, day, hour)
    base_fields = {
        "record_id": record_id,
        "review_id": record_id,
        "landed_at": landed_at,
    }
    return base_fields | {"review": "Fine!", "sentiment": "positive"} | overrides


def write_raw_reviews(spark, path, *rows):
    write_by_date(
        create_raw_df(spark, "reviews", rows), path, landed_on(), keep_other_days=True
    )


def test_scan_prunes_partitions_outside_date_range(spark, lake):
    write_raw_reviews(
        spark, lake.raw("t"), *(make_review(day, day) for day in range(1, 21))
    )
    reviews_df = read_by_landing_date(
        spark, lake.raw("t"), "reviews", make_january_range(5, 6)
    )
    assert sorted(row.record_id for row in reviews_df.collect()) == [5, 6]
    scan = reviews_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numFiles").value() == 2


def test_table_not_partitioned_by_landing_date_is_rejected_or_fully_scanned(
    spark, lake
):
    reviews_df = create_raw_df(
        spark, "reviews", [make_review(1, 5, posted_at=datetime(2024, 1, 4))]
    )
    write_by_date(reviews_df, lake.raw("t"), review_date())
    with pytest.raises(Exception, match="not laid out by landing day"):
        read_by_landing_date(
            spark, lake.raw("t"), "reviews", make_january_range(4)
        ).collect()
    Path(lake.raw("t"), NOT_BY_LANDING_DAY_MARKER).touch()
    assert (
        read_by_landing_date(
            spark, lake.raw("t"), "reviews", make_january_range(5)
        ).count()
        == 1
    )


def test_late_arriving_rows_are_merged_exactly_once(spark, lake, log):
    def append_and_merge(*rows):
        create_raw_df(spark, "reviews", rows).write.mode("append").parquet(
            lake.raw("t")
        )
        merged_df = merge_review_deliveries(
            spark, lake.raw("t"), lake.processed("t"), lake.quarantine("t"), log
        )
        return sorted(merged_df.select("review_id", "review", "deliveries").collect())

    assert append_and_merge() == []
    assert append_and_merge(make_review(1, 9, 12)) == [(1, "fine", 1)]
    assert (
        append_and_merge(make_review(2, 9, 12))
        == append_and_merge()
        == [(1, "fine", 1), (2, "fine", 1)]
    )
    older_review = make_review(3, 8, review_id=1, review="Old")
    tied_review = make_review(4, 9, 12, review_id=2, review="New")
    assert append_and_merge(
        older_review, tied_review, make_review(5, 9, review=None)
    ) == [(1, "fine", 2), (2, "new", 2)]
    assert_same_rows(
        spark.read.parquet(lake.quarantine("t")).select("record_id"), [(5,)]
    )


def test_merge_skips_partitions_before_overlap_window(spark, lake, log):
    def run_merge():
        paths = lake.raw("t"), lake.processed("t"), lake.quarantine("t")
        return merge_review_deliveries(spark, *paths, log, overlap=timedelta(hours=6))

    write_raw_reviews(spark, lake.raw("t"), make_review(1, 1), make_review(2, 2, 12))
    run_merge()
    corrupt_files(
        path
        for path in get_data_file_mtimes(lake.raw("t"))
        if path.parent.name == "day=1"
    )
    write_raw_reviews(spark, lake.raw("t"), make_review(3, 3, review_id=1))
    assert_same_rows(
        run_merge().select("review_id", "record_id", "deliveries"),
        [(1, 3, 2), (2, 2, 1)],
    )
