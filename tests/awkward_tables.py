"""Generates small raw tables that are dense with edge cases.

All names, addresses, tax IDs and malformed text here are synthetic test data.
"""

import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

NAN, INF = float("nan"), float("inf")

# Cutoffs and bounds used by the queries. Timestamps are sampled on and around these boundaries.
BOUNDARY_TIMESTAMPS = [
    datetime(2023, 12, 30),
    datetime(2024, 1, 1),
    datetime(2024, 2, 1),
    datetime(2024, 2, 1, 3),
    datetime(2024, 2, 8),
    datetime(2024, 2, 15),
    datetime(2024, 2, 28),
    datetime(2024, 3, 1, 3),
    datetime(2024, 3, 4),
]
TIME_OFFSETS = [
    timedelta(days=days, microseconds=micros)
    for days in (-1, 0, 1)
    for micros in (-1, 0, 1)
]

TEXT_FRAGMENTS = (
    "good|Great|bad|AWFUL|the|Do|don't|film|x| | | |  |<br />|<|/>|</>|<b>|\n|\r|\x85|\u2028|\u2029"
    '|\t|\xa0|é|e\u0301|İ|\u212a|😀|42|,|"|$1|\\'
).split("|")
SENTIMENTS = ["positive", "negative"] * 6 + [
    None,
    "",
    "Positive",
    "negative ",
    "～",
    "😀",
]
NAMES = [None, "", " ", "João Silva", "Joa\u0303o Silva", "ANA", "ana", "ana "]
EMAILS = [
    None,
    "",
    "a@example.com",
    "A@example.com",
    " a@example.com",
    "none@example.com",
]
DIGIT_STRINGS = [None, ""] + (
    "123.456.789-00|12345678900|1234567890|123456789012|id 123456789 01|١٢٣.٤٥٦|１２|𝟙𝟚|½²|n/a"
    "|(11) 99999-9999|(11) 3333-4444|+55 11 99999-9999|12.345.678/0001-90|***.***.789-**"
).split("|")
AMOUNTS = [None, ""] + (
    "0|-0|-5|0.01|100|100.01|500|1000|2000.00|5000|10000|10000.01|.5|5.|.|+7|1e3|1E+4|1e|e3|NaN"
    "|-nan|+NAN|inf|-Infinity|+INF|infinit|1.0d|1f|0x1p3|1_000|1,5|R$ 9| 12 |\t12\n|\x0b12\x0c"
    "|\xa012|\x1f12|１２|1 2|--1"
).split("|")
CSV_HEADERS = ["review,sentiment"] * 8 + (
    '\ufeffReview,SENTIMENT|\ufeff\ufeffreview,sentiment|review,ſentiment|"review",sentiment|'
    '|\ufeff|a,B,É|"open|,|review,sentiment\u2028'
).split("|")
VALID_CSV_LINES = (
    'fine,positive|"a, b",negative|"say ""hi""",positive|"",""|,|a,|"""",x| pad , negative|'
    "|review,sentiment|1,2.5|-7,-0.0|1234567890123456789,1.|a,b,c|1,2,3|one|back\\,slash"
    '|"two\nlines",positive|"a\n\n""b"",c\n",negative|"x\ny","z\nw"|"\n",\n"a\nb",c,d|a\u2028b,é'
).split("|")
MALFORMED_CSV_LINES = [
    'a"b,positive',
    '"a"b,c',
    '"open,positive',
    '"a\\"b",c',
    '"a" ,b',
    'a,b"',
    '"',
]
JSON_FIELD_NAMES = (
    "review_id|review|sentiment|Sentiment|posted_at|re\\u0076iew||end".split("|")
)
JSON_VALUES = (
    "1|-0|7|9223372036854775807|9223372036854775808|-9223372036854775808|1.0|1e3|1E400|true|false"
    '|null|""|"5"|"true"|"s"|"{"|" a\\"b\\\\ \\u00e9\\n"|"😀"|[]|[1,"a"]|{}|{"k":1,"k":"x"}'
    '|"2024-01-05T10:00:00Z"|"2024-02-30T10:00:00Z"|"2024-01-05T24:00:00Z"|"2024-01-05 10:00:00"'
).split("|")
MALFORMED_JSON = [None, ""] + (
    ' |null|[]|[{"a":1}]|5|"x"|{|{"a":1|{"a":1,}|{a:1}|{\'a\':1}|{"a":NaN}|{"a":01}|{"a":+1}'
    '|{"a":.5}'
    '|{"a":tru,"b":1}|{"a":"\t"}|{"a":"\\x"}|{"a":1}x|{"a":1}{"b":2}|{"a":1},{"end":null}|{"a":1}]}'
    '|{"a":1}],"body":[{"a":1}|{"a":[1,}|{"a":1}/**/|\ufeff{"a":1}|{"a":{"b":x},"c":1}'
).split("|")
METRIC_VALUES = [None, NAN, INF, -INF, 0.0, 0.5, 1.0, -1.0, 2.0, 9.0, 9.0]
KEY_PREFIXES = [
    "raw/",
    "raw/",
    "processed/",
    "curated/",
    "logs/",
    "Raw/",
    "raw",
    "archive/raw/",
    "",
]
KEY_SUFFIXES = (
    "|a.csv|dir/|t/year=2024/month=1/day=5/f|t/year=2024/month=01/day=05/g|t/u é/year=2024/month=2"
    "/day=29/f|t/year=2023/month=2/day=29/f|t/year=0000/month=1/day=1/f|year=2024/month=1/day=5/f"
    "|t/year=2024/month=1/day=5/|t/year=2024/month=1/day=5/x/f|t/year=2024/month=001/day=5/f"
    "|t\n/year=2024/month=1/day=5/f\n|t/year=2023/month=1/day=1/year=2024/month=1/day=2/f"
).split("|")
LOG_MESSAGES = (
    "Run started|Run started|Run finished|Run failed|Run started |Cleaning||Features: htf"
    "|Features: |Features: w2v|Classifier: Lr / Accuracy: 76.3|Classifier: Lr / Accuracy: 80"
    "|Classifier: Lr / Accuracy: nan|Classifier: Nb / Accuracy: 7.|Classifier: Nb / Accuracy: "
    "|Classifier: Nb / Accuracy: 5\u2028|Classifier: L2 / Accuracy: 1"
).split("|")
MALFORMED_LOG_LINES = (
    "|Traceback (most recent call last):|[2024-02-30 03:00:00] - Run started|[2024-01-01 03:0"
    "|[2024-01-01 24:00:00] - x|[2024-01-01 03:00:60] - x|[0000-01-01 03:00:00] - x"
    "|[2024-01-01 03:00:00] -| [2024-01-01 03:00:00] - Run failed"
).split("|")


def _generate_timestamp(rng):
    return rng.choice(BOUNDARY_TIMESTAMPS) + rng.choice(TIME_OFFSETS)


def _add_duplicates(rng, rows):
    return rows + rng.sample(rows, len(rows) // 5)


def _generate_reviews(rng):
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(30))) for _ in range(300)
    ]
    return [
        {
            "record_id": record_id,
            "review_id": rng.choice([None, 1, rng.randrange(150)]),
            "title_id": rng.choice([None, 1, rng.randrange(60)]),
            "person_id": rng.choice([None, 1, rng.randrange(80)]),
            "nome": rng.choice(NAMES),
            "email": rng.choice([*EMAILS, f"{rng.randrange(80)}@example.com"]),
            "origin": rng.choice(["csv", "api", "API", "a/b=c", ""]),
            "posted_at": rng.choice(
                [
                    None,
                    datetime(1969, 12, 31, 23),
                    _generate_timestamp(rng),
                    _generate_timestamp(rng),
                ]
            ),
            "landed_at": _generate_timestamp(rng),
            "stars": rng.choice([None, 0, 1, 2, 3, 4, 5]),
            "review": rng.choice([None, "", *rng.sample(texts, 8)]),
            "sentiment": rng.choice(SENTIMENTS),
        }
        for record_id in rng.sample(range(-50, 5_000), 400)
    ]


def _generate_sentiment_text(rng, sentiment):
    """Generate a short text in which most words match the given sentiment."""
    positive = ["Superb", "moving", "fine!"]
    negative = ["dull", "TEDIOUS", "flat..."]
    matching, opposite = (
        (positive, negative) if sentiment == "positive" else (negative, positive)
    )
    return " ".join(rng.choices(matching * 9 + opposite, k=12))


def _generate_learnable_reviews(rng):
    rows = _generate_reviews(rng) + [
        row | {"record_id": -100 - i} for i, row in enumerate(_generate_reviews(rng))
    ]
    for row in rows:
        rating_sentiment = "positive" if (row["stars"] or 0) > 3 else "negative"
        if row["review"]:
            row["review"] = (
                f"{_generate_sentiment_text(rng, row['sentiment'] or rating_sentiment)} {row['review']}"
            )
    return rows


def _generate_learnable_review_lines(rng):
    sentiments = rng.choices(["positive", "negative"], k=400)
    lines = [
        "review,sentiment",
        *(f'"{_generate_sentiment_text(rng, label)}",{label}' for label in sentiments),
    ]
    extra_rows = [
        {"file_id": -1, "line_no": i, "line_text": text} for i, text in enumerate(lines)
    ]
    return _generate_review_lines(rng) + extra_rows


def _generate_review_lines(rng):
    rows = []
    for file_id in range(60):
        choices = VALID_CSV_LINES * 2 + MALFORMED_CSV_LINES * (file_id % 2)
        text = "\n".join(
            [rng.choice(CSV_HEADERS), *rng.choices(choices, k=rng.randrange(16))]
        )
        line_no = rng.randrange(-3, 3)
        for line in text.split("\n"):
            line_no += rng.choice([1, 1, 2, 70_000])
            rows.append({"file_id": file_id, "line_no": line_no, "line_text": line})
    return rows


def _generate_people(rng):
    keys = {(rng.choice([1, rng.randrange(70)]), rng.randrange(90)) for _ in range(400)}
    rows = [
        {
            "person_id": person_id,
            "revision": revision,
            "updated_at": rng.choice([None, _generate_timestamp(rng)]),
            "landed_at": _generate_timestamp(rng),
            "nome": rng.choice(NAMES),
            "cpf": rng.choice(DIGIT_STRINGS),
            "cnpj": rng.choice(DIGIT_STRINGS),
            "email": rng.choice([*EMAILS, f"{person_id}@example.com"]),
            "telefone": rng.choice(DIGIT_STRINGS),
            "salario": rng.choice(AMOUNTS),
        }
        for person_id, revision in sorted(keys)
    ]
    return _add_duplicates(rng, rows)


def _generate_payload(rng):
    if rng.random() < 0.3:
        return rng.choice(MALFORMED_JSON)
    fields = ['"review_id": 3', '"review": "fine"'] * rng.randrange(2)
    for _ in range(rng.randrange(5)):
        name = rng.choice([rng.choice(JSON_FIELD_NAMES), f"rare.{rng.randrange(150)}"])
        fields.append(f'"{name}" :{rng.choice(JSON_VALUES)}')
    return rng.choice(["{%s}", " { %s }\n"]) % ",".join(fields)


def _generate_feed_records(rng):
    rows = [
        {
            "sequence_no": sequence_no,
            "feed": rng.choice(["reviews", "reviews", "Reviews"]),
            "arrived_at": _generate_timestamp(rng),
            "payload": _generate_payload(rng),
        }
        for sequence_no in range(700)
    ]
    return _add_duplicates(rng, rows)


def _generate_catalog_columns(rng):
    names = ["review", "gone", *(f"rare.{i}" for i in range(30))]
    return [
        {
            "feed": feed,
            "column_name": name,
            "data_type": rng.choice(["string", "bigint"]),
        }
        for feed in ("reviews", "posters")
        for name in names
    ]


def _generate_metric_points(rng):
    rows = []
    for _ in range(900):
        metric = rng.choice(
            ["numFailedTasks", "CoreNodesPending", "NumberOfObjects", "heapUsage"]
        )
        step = (
            timedelta(hours=18) if metric == "NumberOfObjects" else timedelta(minutes=5)
        )
        ts = (
            datetime(2024, 3, 1)
            - step * rng.randrange(70)
            + rng.choice(TIME_OFFSETS[3:6])
        )
        delay = timedelta(hours=rng.choice([0, 0, 0.5, 1, 2, -3])) + rng.choice(
            TIME_OFFSETS[3:6]
        )
        rows.append(
            {
                "resource_name": rng.choice(["a", "a", "A", ""]),
                "metric_name": metric,
                "ts": ts,
                "metric_value": rng.choice(METRIC_VALUES),
                "received_at": ts + delay,
            }
        )
    return _add_duplicates(rng, rows)


def _generate_lake_objects(rng):
    ages = [-1, 0, 1, 2, 30, 60, 90, 335, 365]
    return [
        {
            "object_id": object_id,
            "bucket_name": rng.choice(
                ["main", "main", "Main", f"b{rng.randrange(20)}"]
            ),
            "object_key": rng.choice(KEY_PREFIXES) + rng.choice(KEY_SUFFIXES),
            "created_at": rng.choice(
                [
                    None,
                    *(
                        BOUNDARY_TIMESTAMPS[-1]
                        - timedelta(age)
                        + rng.choice(TIME_OFFSETS)
                        for age in ages
                    ),
                ]
            ),
            "size_bytes": rng.choice([None, 0, rng.randrange(2**40)]),
            "storage_class": rng.choice(
                [None, "STANDARD", "STANDARD_IA", "GLACIER", "glacier"]
            ),
        }
        for object_id in range(700)
    ]


def _generate_access_events(rng):
    names = [None, "unknown", "etl", "ETL", ""]
    rows = [
        {
            "event_id": event_id,
            "event_time": rng.choice(BOUNDARY_TIMESTAMPS[:3]),
            "principal": rng.choice(
                [None, *({"kind": "role", "name": name} for name in names)]
            ),
            "operation": rng.choice(
                ["GetObject"] * 3 + ["PutObject", "DeleteObject", "getobject"]
            ),
            "object_id": rng.choice([None, rng.randrange(12), rng.randrange(800)]),
            "error_code": rng.choice(
                [None, None, None, "AccessDenied", "SlowDown", ""]
            ),
            "bytes_moved": rng.choice([None, rng.randrange(10**12)]),
        }
        for event_id in range(700)
    ]
    return _add_duplicates(rng, rows)


def _generate_log_lines(rng):
    rows = []
    days = [date(2024, 2, 2), date(2024, 2, 3), date(2024, 2, 4), date(2024, 3, 5)]
    for cluster_id in range(4):
        for day in rng.sample(days, 3):
            line_no = 0
            for _ in range(rng.randrange(1, 90)):
                line_no += rng.choice([1, 1, 1, 70_000])
                valid_line = f"[{day} 03:00:{rng.randrange(20):02d}] - {rng.choice(LOG_MESSAGES)}"
                text = (
                    valid_line
                    if rng.random() < 0.7
                    else rng.choice(MALFORMED_LOG_LINES)
                )
                line_key = {
                    "cluster_id": cluster_id,
                    "log_day": day,
                    "line_no": line_no,
                }
                rows.append(line_key | {"line_text": text})
    return rows


def _generate_customers(rng):
    return [
        {
            "c_custkey": key,
            "c_name": rng.choice(NAMES),
            "c_nationkey": rng.choice([None, 0, -3, 24]),
            "c_acctbal": rng.choice(
                [None, NAN, INF, -INF, -0.0, 1e-9, 100.0, 100.01, 1e4, 1e7]
            ),
            "c_mktsegment": rng.choice([None, "BUILDING"]),
        }
        for key in range(80)
    ]


def _generate_embeddings(rng):
    edge_cases = [None, [], [1.0, None], [NAN, 2.0], [INF], [0.5, 0.0, 0.0, 0.0, 7.0]]
    random_vectors = [
        [0.5, *(rng.gauss(0, 1) for _ in range(rng.randrange(4)))] for _ in range(40)
    ]
    return [
        {"vec_id": key, "embedding": vector}
        for key, vector in enumerate(edge_cases + random_vectors)
    ]


def _generate_stop_words(_):
    return [{"word": word} for word in ("the", "do", "don't", "x")]


def _generate_processed_reviews(rng):
    return [
        {
            "record_id": review["record_id"],
            "landed_on": review["landed_at"].date(),
            "nome": rng.choice(["ID_0123abcd", "ID_Ana", "", None]),
            "email": rng.choice(["ab" * 32, "ab" * 32 + " ", "ana@example.com", None]),
        }
        for review in rng.choices(_generate_reviews(rng), k=600)
    ]


_GENERATORS = {
    "reviews": _generate_reviews,
    "review_lines": _generate_review_lines,
    "people": _generate_people,
    "feed_records": _generate_feed_records,
    "catalog_columns": _generate_catalog_columns,
    "metric_points": _generate_metric_points,
    "lake_objects": _generate_lake_objects,
    "access_events": _generate_access_events,
    "log_lines": _generate_log_lines,
    "customer": _generate_customers,
    "embeddings": _generate_embeddings,
    "stop_words": _generate_stop_words,
    "processed_reviews": _generate_processed_reviews,
}
_NARROW_TYPES = {
    "stars": pa.int32(),
    "c_nationkey": pa.int32(),
    "embedding": pa.list_(pa.float32()),
}


def write_edge_case_tables(folder, seed, telling=False):
    """Write one Parquet file per table into ``folder``, with its rows in random order.

    If ``telling`` is true, most reviews also contain sentiment words that a model can learn from.
    """
    rng = random.Random(seed)
    overrides = {
        "reviews": _generate_learnable_reviews,
        "review_lines": _generate_learnable_review_lines,
    }
    for name, generate in (_GENERATORS | overrides if telling else _GENERATORS).items():
        rows = generate(rng)
        rng.shuffle(rows)
        table = pa.Table.from_pylist(rows)
        fields = [
            (field.name, _NARROW_TYPES.get(field.name, field.type))
            for field in table.schema
        ]
        pq.write_table(table.cast(pa.schema(fields)), f"{folder}/{name}.parquet")
