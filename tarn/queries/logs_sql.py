"""DuckDB reference SQL for the log queries."""

_LINES = r"""
    SELECT *,
           try_cast(regexp_extract(
               line_text, '^\[(\d{4}-\d\d-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)\] - ', 1
           ) AS TIMESTAMP) AS stamp,
           if(year(stamp) > 0, stamp, NULL) AS logged_at,
           if(logged_at IS NULL, line_text, line_text[25:]) AS message
    FROM log_lines
"""

_FILE_WINDOW = "PARTITION BY cluster_id, log_day ORDER BY line_no"
_CLUSTER_WINDOW = "PARTITION BY cluster_id ORDER BY log_day, line_no"

ENTRIES = f"""
    SELECT cluster_id, log_day, min(line_no) AS line_no, min(logged_at) AS logged_at,
           string_agg(message, chr(10) ORDER BY line_no) AS message, count(*)::INT AS n_lines
    FROM (SELECT *, count(logged_at) OVER ({_FILE_WINDOW}) AS entry_no FROM ({_LINES}))
    GROUP BY cluster_id, log_day, entry_no
"""

MERGED_DAYS = f"""
    SELECT strftime(log_day, '%Y%m%d') || '-log_spark.txt' AS file_name,
           row_number() OVER (
               PARTITION BY log_day ORDER BY sort_time NULLS FIRST, cluster_id, line_no
           ) AS out_line_no,
           line_text
    FROM (
        SELECT *, last_value(logged_at IGNORE NULLS) OVER ({_FILE_WINDOW}) AS sort_time FROM ({_LINES})
    )
"""

RUNS = f"""
    WITH numbered AS (
        SELECT *, count(*) FILTER (message = 'Run started') OVER ({_CLUSTER_WINDOW}) AS run_no,
               lag(message) OVER ({_CLUSTER_WINDOW}) AS previous,
               row_number() OVER ({_CLUSTER_WINDOW}) AS place,
               CASE message WHEN 'Run finished' THEN 'succeeded'
                            WHEN 'Run failed' THEN 'failed' END AS verdict
        FROM ({_LINES}) WHERE logged_at IS NOT NULL
    ), endings AS (
        FROM numbered
        QUALIFY row_number() OVER (
            PARTITION BY cluster_id, run_no
            ORDER BY if(verdict IS NULL, NULL, place) NULLS LAST, place DESC
        ) = 1
    )
    SELECT cluster_id, s.log_day, s.line_no, s.logged_at AS started_at,
           coalesce(e.verdict, 'unfinished') AS outcome,
           date_diff('second', s.logged_at, e.logged_at) AS duration_seconds,
           if(e.verdict IS NULL, e.message, e.previous) AS last_step
    FROM numbered AS s JOIN endings AS e USING (cluster_id, run_no)
    WHERE s.message = 'Run started'
"""

STEP_DURATIONS = rf"""
    WITH steps AS (
        SELECT log_day, regexp_replace(message, '\b\d[\d.]*', '#', 'g') AS step,
               date_diff('second', logged_at, lead(logged_at) OVER ({_CLUSTER_WINDOW})) AS taken
        FROM ({_LINES}) WHERE logged_at IS NOT NULL
        QUALIFY lead(message) OVER ({_CLUSTER_WINDOW}) <> 'Run started'
    )
    SELECT log_day, step, count(*) AS n_times, sum(taken)::BIGINT AS total_seconds,
           avg(taken) AS mean_seconds, max(taken) AS max_seconds
    FROM steps WHERE step NOT IN ('Run finished', 'Run failed') GROUP BY log_day, step
"""

ACCURACY_HISTORY = rf"""
    WITH headed AS (
        SELECT *, last_value(
            if(message = 'Run started' OR message LIKE 'Features: %', message, NULL) IGNORE NULLS
        ) OVER ({_CLUSTER_WINDOW}) AS heading,
        regexp_extract(
            message, '^Classifier: ([A-Za-z]+) / Accuracy: (.*)$', ['name', 'score']
        ) AS result
        FROM ({_LINES}) WHERE logged_at IS NOT NULL
    ), results AS (
        SELECT cluster_id, log_day, line_no, logged_at, result.name AS classifier,
               nullif(heading, 'Run started')[11:] AS feature_set,
               if(regexp_full_match(result.score, '\d+(\.\d+)?'), result.score, NULL)::DOUBLE
                   AS accuracy
        FROM headed WHERE result.name <> ''
    )
    SELECT *, lag(accuracy IGNORE NULLS) OVER (
        PARTITION BY cluster_id, classifier, feature_set ORDER BY log_day, line_no
    ) AS previous_accuracy
    FROM results
"""
