"""Test reports on small synthetic inputs against hand-computed results."""

from datetime import date, datetime

import pytest

from tarn.operators import access, logs, privacy, storage, terms
from tarn.session import create_small_dataframe
from tests.support import assert_same_rows, create_raw_df

DAY, NEXT_DAY = date(2024, 1, 1), date(2024, 1, 2)
SAMPLE_LOG = """\
[2024-01-01 23:00:00] - Run started
[2024-01-01 23:00:10] - Features: htf
[2024-01-01 23:00:40] - Classifier: LR / Accuracy: 70.5
[2024-01-01 23:01:00] - Run finished
[2024-01-01 23:58:00] - Run started
[2024-01-01 23:58:30] - Features: htf
[2024-01-02 00:00:00] - Classifier: LR / Accuracy: 72.0
[2024-01-02 00:00:05] - Run failed
[2024-01-02 00:61:00] - Run finished
[2024-01-02 01:00:00] - Run started
[2024-01-02 01:00:07] - Classifier: LR / Accuracy: nan"""


@pytest.fixture
def lines(spark):
    rows = [
        {
            "cluster_id": 1,
            "log_day": DAY if line_no < 7 else NEXT_DAY,
            "line_no": line_no,
            "line_text": text,
        }
        for line_no, text in enumerate(SAMPLE_LOG.splitlines(), start=1)
    ]
    return create_raw_df(spark, "log_lines", rows)


def test_run_outcomes(lines):
    assert_same_rows(
        logs.summarize_runs(lines).select(
            "line_no", "outcome", "duration_seconds", "last_step"
        ),
        [
            (1, "succeeded", 60, "Classifier: LR / Accuracy: 70.5"),
            (5, "failed", 125, "Classifier: LR / Accuracy: 72.0"),
            (10, "unfinished", 7, "Classifier: LR / Accuracy: nan"),
        ],
    )


def test_step_durations(lines):
    assert_same_rows(
        logs.compute_step_durations(lines),
        [
            (DAY, "Run started", 2, 40, 20.0, 30),
            (DAY, "Features: htf", 2, 120, 60.0, 90),
            (DAY, "Classifier: LR / Accuracy: #", 1, 20, 20.0, 20),
            (NEXT_DAY, "Classifier: LR / Accuracy: #", 1, 5, 5.0, 5),
            (NEXT_DAY, "Run started", 1, 7, 7.0, 7),
        ],
    )


def test_accuracy_history(lines):
    history_df = logs.extract_accuracy_history(lines)
    assert_same_rows(
        history_df.select("line_no", "feature_set", "accuracy", "previous_accuracy"),
        [(3, "htf", 70.5, None), (7, "htf", 72.0, 70.5), (11, None, None, None)],
    )


def test_superseded_versions(spark):
    versions = [
        ("raw/a", 1, 10),
        ("raw/a", 2, 20),
        ("raw/a", 2, 70),
        ("raw/b", 1, None),
    ]
    versions.append(("logs/c", 1, 5))
    rows = [
        {"object_id": object_id, "bucket_name": "b", "object_key": key}
        | {"created_at": datetime(2024, 1, day), "size_bytes": size}
        for object_id, (key, day, size) in enumerate(versions)
    ]
    assert_same_rows(
        storage.compute_superseded_volume(create_raw_df(spark, "lake_objects", rows)),
        [("b", "raw", 2, 2, 70, 30, 0.3), ("b", "logs", 1, 0, 5, 0, 0.0)],
    )


def test_daily_access(spark):
    events = [
        (1, "etl", "GetObject", 1, None, 100),
        (1, "etl", "GetObject", 1, None, 100),
        (2, "etl", "PutObject", 1, None, 7),
        (3, "etl", "DeleteObject", 1, "AccessDenied", None),
        (4, None, "GetObject", 9, "SlowDown", 5),
    ]
    columns = (
        "event_id",
        "principal",
        "operation",
        "object_id",
        "error_code",
        "bytes_moved",
    )
    rows = [
        dict(
            zip(columns, event),
            principal={"name": event[1]},
            event_time=datetime(2024, 1, 1, 9),
        )
        for event in events
    ]
    objects_df = create_raw_df(
        spark, "lake_objects", [{"object_id": 1, "object_key": "raw/a"}]
    )
    assert_same_rows(
        access.summarize_daily_access(
            create_raw_df(spark, "access_events", rows), objects_df
        ),
        [
            (DAY, "etl", "raw", 3, 1, 1, 0, 1, 100),
            (DAY, "unknown", "unknown", 1, 0, 0, 0, 0, 0),
        ],
    )


def test_reidentification_risk(spark):
    people = [(1, 1, "z", "9"), (1, 2, "a", "1"), (2, 1, "a", "1")]
    people += [(3, 1, "a", "2"), (4, 1, None, "2")]
    masked_df = create_small_dataframe(
        spark, people, "person_id INT, revision INT, cpf STRING, salario STRING"
    )
    assert_same_rows(
        privacy.measure_reidentification_risk(
            masked_df, ["cpf", "salario"], min_crowd=3
        ),
        [("cpf", 4, 2, 1, 1), ("salario", 4, 2, 0, 4), ("cpf+salario", 4, 3, 2, 4)],
    )


def test_pseudonym_collisions(spark):
    # The digests of "b" and "e" both start with "3"; the digest of "a" starts with "c".
    names = [(1, "b"), (2, "b"), (3, "e"), (4, "a"), (5, "a"), (6, None)]
    people_df = create_small_dataframe(spark, names, "person_id INT, nome STRING")
    assert_same_rows(
        privacy.find_pseudonym_collisions(people_df, length=1), [("ID_3", 2, 3)]
    )


def test_discriminative_terms(spark):
    rows = [("positive", ["fun", "fun", "film"]), ("positive", ["fun", "bold", "cute"])]
    rows += [("negative", ["dull", "film"]), ("negative", ["dull", "fun"])]
    docs_df = create_small_dataframe(
        spark, rows, "sentiment STRING, terms ARRAY<STRING>"
    )
    assert_same_rows(
        terms.find_discriminative_terms(docs_df, 2),
        [
            ("positive", "bold", 1, 1, 0, 0.5),
            ("positive", "cute", 2, 1, 0, 0.5),
            ("negative", "dull", 1, 2, 0, 1.0),
        ],
    )
