"""Tests for skewed-key and large-table code paths, triggered by lowering their thresholds."""

import random
from datetime import date

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    row_number,
    spark_partition_id,
    xxhash64,
)

from tarn.operators import gaps, lookup, ordered, salting
from tarn.queries import text
from tarn.session import session_settings, create_small_dataframe
from tests.support import assert_same_rows, get_physical_plan

NO_COALESCE_CONFIG = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def numbered(spark):
    rng = random.Random(5)
    rows = [
        (
            rng.choice(["hot", "hot", "cold", None]),
            date(2024, 1, rng.randint(1, 3)),
            position,
            value,
        )
        for position in rng.sample(range(-300, 300), 400)
        for value in [rng.choice([None, None, rng.randrange(100)])]
    ]
    return create_small_dataframe(
        spark, rows, "key STRING, day DATE, place BIGINT, value BIGINT"
    )


@pytest.mark.parametrize("block_rows", [1, 7, 10_000])
def test_preceding_aggregates_match_window_aggregates(
    numbered, monkeypatch, block_rows
):
    monkeypatch.setattr(ordered, "BLOCK_ROWS", block_rows)
    agg_funcs = {"total": F.sum, "low": F.min, "high": F.max}
    result_df = ordered.with_preceding_aggregates(
        numbered,
        ["key"],
        ["day", "place"],
        **{name: (agg_func, col("value")) for name, agg_func in agg_funcs.items()},
    )
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("day", "place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_cols = {
        name: agg_func("value").over(preceding_window)
        for name, agg_func in agg_funcs.items()
    }
    assert_same_rows(result_df, numbered.withColumns(expected_cols))


@pytest.mark.parametrize("day", ["day", None])
def test_row_numbers_are_consecutive_across_partitions(spark, numbered, day):
    with session_settings(
        spark, NO_COALESCE_CONFIG | {"spark.sql.shuffle.partitions": "11"}
    ):
        result_df = ordered.number_rows(numbered, "number", ["value", "place"], day)
        assert result_df.select(spark_partition_id()).distinct().count() > 5
    expected_col = row_number().over(
        Window.partitionBy(day or lit(0)).orderBy("value", "place")
    )
    assert_same_rows(result_df, numbered.withColumn("number", expected_col))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, numbered, how):
    lookup_df = create_small_dataframe(
        spark, [("hot", 1), ("hot", 2), ("absent", 3)], "key STRING, extra INT"
    )
    joined_df = salting.salted_join(numbered, lookup_df, ["key"], "place", how)
    assert_same_rows(joined_df, numbered.join(lookup_df, "key", how))


def test_salted_group_totals_match_window_totals(numbered):
    totals_df = salting.with_group_totals(
        numbered, ["key"], "place", total=(F.sum, col("value"))
    )
    expected_col = F.sum("value").over(Window.partitionBy("key"))
    assert_same_rows(
        totals_df, numbered.dropna(subset="key").withColumn("total", expected_col)
    )


@pytest.mark.parametrize("count", [1, 50, 9_999])
def test_sample_by_hash_matches_order_by_limit(spark, count):
    df = spark.range(5_000).withColumn("lot", xxhash64("id"))
    assert_same_rows(
        salting.sample_by_hash(df, "lot", count), df.orderBy("lot").limit(count)
    )


def test_gaps_are_filled_across_chunks(spark, monkeypatch):
    monkeypatch.setattr(gaps, "PIECE_STEPS", 3)
    series_df = create_small_dataframe(
        spark, [("a", 0), ("a", 1), ("a", 8), ("b", 11)], "key STRING, step INT"
    )
    filled_df = gaps.fill_gaps(series_df, ["key"], col("step"), last_step=lit(11))
    steps_df = filled_df.select("key", col("step") + col("steps_since"))
    assert_same_rows(steps_df, [("a", step) for step in range(12)] + [("b", 11)])


@pytest.mark.parametrize("how", ["inner", "left"])
def test_large_lookup_broadcasts_only_hot_keys(spark, monkeypatch, how):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 10_000)
    skewed_df = spark.range(3_000).withColumn(
        "key", expr("if(id % 3 = 0, -1, nullif(id % 500, 7))")
    )
    lookup_df = skewed_df.filter("key < 400").groupBy("key").count()
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = lookup.join_lookup(skewed_df, lookup_df, "key", "count", how)
        assert "BroadcastHashJoin" in get_physical_plan(joined_df)
        assert "SortMergeJoin" in get_physical_plan(joined_df)
        assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))
