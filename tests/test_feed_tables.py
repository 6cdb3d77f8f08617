"""Test ingestion of JSON feeds into typed tables. All messages and personal data are synthetic."""

import hashlib
import json
from collections import defaultdict
from datetime import datetime

import pytest

from tarn.operators.masking import PERSONAL_DATA_POLICY
from tarn.plans import feeds
from tarn.queries import ingest
from tests import brute_force
from tests.support import create_raw_df, read_table_rows

ARRIVAL_TIME = datetime(2024, 1, 5)


def ingest_messages(spark, lake, log, messages):
    rows = [
        {
            "sequence_no": sequence_no,
            "feed": feed,
            "payload": payload,
            "arrived_at": ARRIVAL_TIME,
        }
        for sequence_no, (feed, payload) in enumerate(messages)
    ]
    create_raw_df(spark, "feed_records", rows * 2).write.mode("overwrite").parquet(
        lake.raw("t")
    )
    return feeds.feeds_to_processed(spark, lake.raw("t"), lake, log)


def test_values_match_reference_json_parser(spark, tables):
    messages = {
        (row["sequence_no"], row["feed"]): brute_force.parse_json_object(row["payload"])
        or {}
        for row in read_table_rows(tables, "feed_records")
    }
    expected = {
        (sequence_no, field, feed): value
        for (sequence_no, feed), message in messages.items()
        for field, value in message.items()
        if value is not None
    }
    types_by_field = defaultdict(set)
    for (_, field, feed), value in expected.items():
        types_by_field[field, feed].add(brute_force.infer_json_type(value))

    actual = {
        row[:3]: row[3:]
        for row in ingest.feeds_to_processed_job(spark, tables).collect()
    }
    assert (
        {key for key in expected if key[1] != "salario"} <= set(actual) <= set(expected)
    )
    for key, (data_type, text, number) in actual.items():
        value, types = expected[key], types_by_field[key[1:]]
        if key[1] in PERSONAL_DATA_POLICY:
            assert data_type == "string"
            assert (
                key[1] != "email" or text == hashlib.sha256(value.encode()).hexdigest()
            )
        elif types <= {"bigint", "double"} and "double" in types:
            assert (data_type, text, number) == ("double", None, float(value))
        elif types in ({"array"}, {"struct"}):
            assert ({data_type}, text, number) == (types, None, None)
        else:
            assert data_type == (min(types) if len(types) == 1 else "string")
            assert (text if isinstance(value, str) else json.loads(text)) == value


def test_rejects_feeds_exceeding_column_limit(spark, lake, log, monkeypatch):
    monkeypatch.setattr(feeds, "MAX_COLUMNS", 1)
    with pytest.raises(ValueError, match="at most 1 columns"):
        ingest_messages(spark, lake, log, [("a", '{"x": 1, "y": 2}')])
