"""Tests for physical plan properties that determine query cost on large tables."""

import re

import pytest

from tarn.queries import logs, monitoring, privacy, quality, storage, text
from tarn.session import session_settings
from tarn.sources import tables
from tests.support import get_physical_plan


@pytest.fixture
def plan_of(spark, awkward_tables, monkeypatch):
    """Plan queries as if tables were large, with no automatic repartitioning or broadcasts."""
    monkeypatch.setattr(tables, "ROW_GROUP_BYTES", 1)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with session_settings(spark, settings):
        yield lambda query: get_physical_plan(query(spark, awkward_tables))


@pytest.mark.parametrize(
    "query",
    [
        text.clean_review_text,
        text.review_tokens,
        text.term_tfidf,
        privacy.mask_people_strict,
        privacy.mask_policy_typed_table,
    ],
)
def test_plan_has_no_shuffle_or_python_udf(plan_of, query):
    assert not re.search(r"\bExchange|Python|Arrow", plan_of(query))


@pytest.mark.parametrize(
    "query",
    [
        quality.class_balance,
        monitoring.alarm_period_states,
        storage.retention_plan,
        text.vocabulary_growth_approx,
    ],
)
def test_reports_scan_once_and_partially_aggregate_before_shuffle(plan_of, query):
    plan = plan_of(query)
    assert plan.count("FileScan") == 1
    assert "partial_" in plan.rpartition("Exchange")[2]


@pytest.mark.parametrize(
    ("query", "pushed", "unread"),
    [
        (
            monitoring.raw_arrival_gaps,
            "StringStartsWith(object_key,raw/)",
            "size_bytes",
        ),
        (
            monitoring.sustained_alarm_episodes,
            "(metric_name,CoreNodesPending)",
            "received_at",
        ),
        (privacy.pseudonym_collisions, "IsNotNull(nome)", "cpf"),
        (storage.raw_object_access_trail, "EqualTo(operation,GetObject)", "kind"),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    plan_of, query, pushed, unread
):
    plan = plan_of(query)
    assert pushed in plan
    assert f"{unread}:" not in "".join(re.findall(r"ReadSchema: (.*)", plan))


@pytest.mark.parametrize("query", [logs.run_outcomes, logs.run_step_durations])
def test_cluster_log_lines_are_hash_partitioned_by_block(plan_of, query):
    partitioning_pattern = (
        r"hashpartitioning\(cluster_id\S+ log_day\S+ _block.*\n.*Union"
    )
    assert re.search(partitioning_pattern, plan_of(query))
