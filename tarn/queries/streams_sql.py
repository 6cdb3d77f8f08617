"""DuckDB SQL that computes the expected final streaming results from the full tables."""

from tarn.queries.monitoring_sql import FIVE_MINUTES
from tarn.queries.privacy_sql import MASKED_NAME
from tarn.queries.quality_sql import COMPLETE

CURRENT_PERSONS = f"""
    SELECT person_id, revision, updated_at, {MASKED_NAME} AS nome, sha256(email) AS email,
           count(DISTINCT revision) OVER (PARTITION BY person_id) AS n_revisions
    FROM people
    QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY revision DESC) = 1
"""

CLASS_COUNTS = f"""
    SELECT origin, coalesce(posted_at, landed_at)::DATE AS review_date, count(*) AS n_rows,
           count(*) FILTER (NOT ({COMPLETE})) AS n_dropped,
           count(review) FILTER (sentiment = 'positive') AS n_positive,
           count(review) FILTER (sentiment = 'negative') AS n_negative,
           n_rows - n_dropped - n_positive - n_negative AS n_other
    FROM reviews GROUP BY origin, review_date
"""

ON_TIME_METRIC_WINDOWS = f"""
    SELECT resource_name, metric_name, {FIVE_MINUTES} AS window_start, count(*) AS n_points,
           sum(metric_value) AS value_sum, avg(metric_value) AS value_mean
    FROM metric_points WHERE isfinite(metric_value) AND received_at <= ts + INTERVAL 1 HOUR
    GROUP BY ALL
"""

FAILED_TASK_CHANGES = f"""
    WITH sums AS (
        SELECT resource_name, window_start AS period_start, value_sum
        FROM ({ON_TIME_METRIC_WINDOWS}) WHERE metric_name = 'numFailedTasks'
    ), spine AS (
        SELECT resource_name, unnest(generate_series(
            min(period_start), max(period_start) + INTERVAL 300 SECOND, INTERVAL 300 SECOND
        )) AS period_start
        FROM sums GROUP BY resource_name
    )
    SELECT resource_name, period_start, if(value_sum >= 1, 'ALARM', 'OK') AS new_state,
           coalesce(value_sum, 0) AS failed_tasks
    FROM spine LEFT JOIN sums USING (resource_name, period_start)
    QUALIFY new_state <> lag(new_state, 1, 'OK')
        OVER (PARTITION BY resource_name ORDER BY period_start)
"""

# Assumes the last arrival is more than a day in the past.
SILENCE_CHANGES = """
    WITH gaps AS (
        SELECT origin, landed_at, landed_at + INTERVAL 24 HOUR AS due,
               lead(landed_at) OVER (PARTITION BY origin ORDER BY landed_at) AS resumed
        FROM reviews
    )
    SELECT origin, landed_at AS silent_since, 'ALARM' AS new_state, due AS changed_at
    FROM gaps
    WHERE due < coalesce(resumed, (SELECT greatest(max(landed_at), '2024-03-04') FROM reviews))
    UNION ALL SELECT origin, landed_at, 'OK', resumed FROM gaps WHERE resumed > due
"""

SERVED_TITLE_COUNTS = f"""
    SELECT title_id, count(*) FILTER (landed_at < '2024-03-01 03:00:00') AS n_batch,
           count(*) - n_batch AS n_live,
           count(*) FILTER (sentiment = 'positive') AS n_positive,
           count(*) FILTER (sentiment = 'negative') AS n_negative
    FROM reviews WHERE title_id IS NOT NULL AND {COMPLETE} GROUP BY title_id
"""
