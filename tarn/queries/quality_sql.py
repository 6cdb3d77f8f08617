"""DuckDB SQL equivalents of the data quality queries."""

COMPLETE = "review IS NOT NULL AND sentiment IS NOT NULL"

_COLUMNS = {
    "reviews": (
        "record_id review_id title_id person_id nome email origin posted_at landed_at stars "
        "review sentiment"
    ).split(),
    "people": (
        "person_id revision updated_at landed_at nome cpf cnpj email telefone salario"
    ).split(),
}

NULL_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{name}' AS column_name, {ordinal} AS ordinal,
           count(*) - count({name}) AS n_null, count(*) AS n_rows,
           100 * n_null / n_rows AS null_pct
    FROM {table} HAVING n_null > 0
    """
    for table, names in _COLUMNS.items()
    for ordinal, name in enumerate(names, start=1)
)

_NULL_NAMES = ", ".join(
    f"if({name} IS NULL, '{name}', NULL)" for name in _COLUMNS["reviews"]
)

NULL_COLUMNS_PER_ROW = f"""
    SELECT record_id, len(null_columns) = 0 AS kept, null_columns
    FROM (
        SELECT record_id, list_filter([{_NULL_NAMES}], lambda n: n IS NOT NULL) AS null_columns
        FROM reviews
    )
"""

CLASS_BALANCE = f"""
    SELECT (SELECT count(*) FROM reviews) AS n_raw, count(*) AS n_kept,
           count(*) FILTER (sentiment = 'positive') AS n_positive,
           count(*) FILTER (sentiment = 'negative') AS n_negative,
           n_kept - n_positive - n_negative AS n_other,
           count(DISTINCT sentiment) AS n_classes,
           100 * n_positive / nullif(n_positive + n_negative, 0) AS positive_pct
    FROM reviews WHERE {COMPLETE}
"""

DAILY_QUALITY = f"""
    SELECT origin, landed_at::DATE AS landed_on, count(*) AS n_rows,
           count(*) - count(review) AS n_null_review,
           count(*) - count(sentiment) AS n_null_sentiment,
           count(*) FILTER ({COMPLETE}) AS n_kept,
           100 * (n_rows - n_kept) / n_rows AS dropped_pct,
           count(review) FILTER (sentiment = 'positive') AS n_positive,
           count(review) FILTER (sentiment = 'negative') AS n_negative,
           count(*) FILTER (landed_at > posted_at + INTERVAL 24 HOUR) AS n_late,
           count(review_id) FILTER (delivery > 1) AS n_redelivered
    FROM (
        SELECT *,
               row_number() OVER (PARTITION BY review_id ORDER BY landed_at, record_id) AS delivery
        FROM reviews
    )
    GROUP BY origin, landed_on
"""

LABEL_INDEX = f"""
    SELECT sentiment,
           if(n_fit > 0, row_number() OVER (ORDER BY n_fit DESC, sentiment) - 1, NULL)::DOUBLE
               AS label,
           n_fit, n_later
    FROM (
        SELECT sentiment, count(*) FILTER (landed_at < '2024-01-01') AS n_fit,
               count(*) - n_fit AS n_later
        FROM reviews WHERE {COMPLETE} GROUP BY sentiment
    )
"""

RUN_COUNTS = f"""
    UNPIVOT (
        SELECT origin, count(*) AS rows_read, count(*) - count(review) AS null_review,
               count(*) - count(sentiment) AS null_sentiment,
               count(*) FILTER ({COMPLETE}) AS rows_kept,
               count(review) FILTER (sentiment = 'positive') AS positive,
               count(review) FILTER (sentiment = 'negative') AS negative
        FROM reviews GROUP BY origin
    ) ON COLUMNS(* EXCLUDE origin) INTO NAME measure VALUE amount
"""
