"""Check that approximate queries match exact results within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

from pyspark.sql.functions import expr, lit

from tarn.operators.quality import distinct_estimates
from tarn.operators.sketches import find_frequent_values
from tarn.queries import monitoring, quality, text
from tests import brute_force
from tests.support import read_table_rows


def is_within_tolerance(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def assert_frequent_items(result, exact_counts):
    total = sum(exact_counts.values())
    assert {value for value, n in exact_counts.items() if n >= 0.001 * total} <= {
        r[0] for r in result
    }
    for value, approx_count, n_total in result:
        assert n_total == total
        assert exact_counts[value] >= 0.0005 * total
        assert abs(approx_count - exact_counts[value]) <= 0.00025 * total


def test_approx_distinct_count_per_column(spark, tables):
    rows_by_table = {
        table: read_table_rows(tables, table) for table in quality.PROFILED_TABLES
    }
    result = quality.column_distinct_approx(spark, tables).collect()
    assert len(result) == sum(len(table[0]) for table in rows_by_table.values())
    for table, column, n_non_null, estimate in result:
        values = [
            row[column] for row in rows_by_table[table] if row[column] is not None
        ]
        assert n_non_null == len(values)
        assert is_within_tolerance(estimate, len(set(values)))


def test_approx_distinct_count_of_high_cardinality_empty_and_null_columns(spark):
    df = spark.range(500_000).select(
        "id", lit("").alias("a.b"), lit(None).alias("none")
    )
    estimates = {
        row.column_name: row.approx_distinct for row in distinct_estimates(df).collect()
    }
    assert is_within_tolerance(estimates.pop("id"), 500_000)
    assert estimates == {"a.b": 1, "none": 0}
    assert {tuple(row[1:]) for row in distinct_estimates(df.limit(0)).collect()} == {
        (0, 0)
    }


def test_frequent_terms(spark, tables):
    counts = Counter(
        term for row in brute_force.read_documents(tables) for term in row["terms"]
    )
    assert_frequent_items(text.frequent_terms_approx(spark, tables).collect(), counts)


def test_frequent_values_when_sketch_overflows(spark):
    value_expr = expr(
        "string(if(id % 2 = 0, -id, 20000 div (1 + pmod(hash(id), 20000))))"
    )
    df = spark.range(600_000, numPartitions=3).select(value_expr.alias("value"))
    counts = Counter(dict(df.groupBy("value").count().collect()))
    assert_frequent_items(find_frequent_values(df, "value", 0.001).collect(), counts)


def test_vocabulary_growth(spark, tables):
    docs_by_week = defaultdict(list)
    for row in brute_force.read_documents(tables):
        day = row["landed_at"].date()
        docs_by_week[day - timedelta(day.weekday())].append(row["terms"])
    result = sorted(text.vocabulary_growth_approx(spark, tables).collect())
    cumulative_terms = set()
    assert [row.week_start for row in result] == sorted(docs_by_week)
    for row in result:
        terms = set().union(*docs_by_week[row.week_start])
        cumulative_terms |= terms
        assert row.n_documents == len(docs_by_week[row.week_start])
        assert is_within_tolerance(row.approx_terms, len(terms))
        assert is_within_tolerance(row.approx_terms_so_far, len(cumulative_terms))


def test_daily_percentiles(spark, tables):
    groups = defaultdict(list)
    for row in read_table_rows(tables, "metric_points"):
        if row["metric_value"] is not None and math.isfinite(row["metric_value"]):
            key = row["resource_name"], row["metric_name"], row["ts"].date()
            groups[key].append(row["metric_value"])
    result = monitoring.metric_percentiles_approx(spark, tables).collect()
    assert sorted(row[:3] for row in result) == sorted(groups)
    for row in result:
        values, rank_tolerance = sorted(groups[row[:3]]), 0.01 * row.n_points + 1
        assert row.n_points == len(values)
        assert row.p50 <= row.p95 <= row.p99
        for quantile, estimate in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            ranks = range(
                bisect_left(values, estimate) + 1, bisect_right(values, estimate) + 1
            )
            assert any(
                abs(rank - quantile * row.n_points) <= rank_tolerance for rank in ranks
            )
