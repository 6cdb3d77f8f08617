"""Declared schemas of the raw tables. Timestamps are UTC, stored without a time zone."""

# Review CSV files have these two string columns, in order, and escape quotes by doubling them.
REVIEW_CSV_COLUMNS = ("review", "sentiment")
REVIEW_CSV_SCHEMA = ", ".join(f"{name} STRING" for name in REVIEW_CSV_COLUMNS)
REVIEW_CSV_OPTIONS = {"escape": '"'}

RAW_SCHEMAS = {
    "reviews": """
        record_id BIGINT, review_id BIGINT, title_id BIGINT, person_id BIGINT,
        nome STRING, email STRING, origin STRING,
        posted_at TIMESTAMP_NTZ, landed_at TIMESTAMP_NTZ,
        stars INT, review STRING, sentiment STRING
    """,
    "review_lines": "file_id BIGINT, line_no BIGINT, line_text STRING",
    "people": """
        person_id BIGINT, revision BIGINT, updated_at TIMESTAMP_NTZ, landed_at TIMESTAMP_NTZ,
        nome STRING, cpf STRING, cnpj STRING, email STRING, telefone STRING, salario STRING
    """,
    "feed_records": "sequence_no BIGINT, feed STRING, arrived_at TIMESTAMP_NTZ, payload STRING",
    "catalog_columns": "feed STRING, column_name STRING, data_type STRING",
    "stop_words": "word STRING",
    "metric_points": """
        resource_name STRING, metric_name STRING, ts TIMESTAMP_NTZ,
        metric_value DOUBLE, received_at TIMESTAMP_NTZ
    """,
    "lake_objects": """
        object_id BIGINT, bucket_name STRING, object_key STRING,
        created_at TIMESTAMP_NTZ, size_bytes BIGINT, storage_class STRING
    """,
    "access_events": """
        event_id BIGINT, event_time TIMESTAMP_NTZ, principal STRUCT<kind: STRING, name: STRING>,
        operation STRING, object_id BIGINT, error_code STRING, bytes_moved BIGINT
    """,
    "log_lines": "cluster_id BIGINT, log_day DATE, line_no BIGINT, line_text STRING",
    "processed_reviews": """
        record_id BIGINT, landed_on DATE, nome STRING, email STRING, written_at TIMESTAMP_NTZ
    """,
}

# The ingestion timestamp column of each table that supports streaming.
ARRIVAL_COLUMNS = {
    "reviews": "landed_at",
    "people": "landed_at",
    "feed_records": "arrived_at",
    "metric_points": "received_at",
}
