"""DuckDB SQL equivalents of the monitoring queries."""

FIVE_MINUTES = "time_bucket(INTERVAL 300 SECOND, ts, TIMESTAMP '1970-01-01')"

METRIC_SERIES = f"""
    SELECT resource_name, metric_name, {FIVE_MINUTES} AS period_start, count(*) AS n_points,
           sum(metric_value) AS value_sum, avg(metric_value) AS value_mean,
           min(metric_value) AS value_min, max(metric_value) AS value_max
    FROM metric_points WHERE isfinite(metric_value)
    GROUP BY ALL
"""

# Gap-filled periods for each series, from its first data point through the table's latest sample.
_ALL_PERIODS = """
    WITH alarms(alarm_name, metric_name, width) AS (
        VALUES ('failed_tasks', 'numFailedTasks', INTERVAL 300 SECOND),
               ('pending_nodes', 'CoreNodesPending', INTERVAL 600 SECOND),
               ('no_data', 'NumberOfObjects', INTERVAL 86400 SECOND)
    ), filled AS (
        SELECT alarm_name, resource_name, width,
               time_bucket(width, ts, TIMESTAMP '1970-01-01') AS period_start, count(*) AS n_points,
               if(alarm_name = 'failed_tasks', sum(metric_value), avg(metric_value)) AS observed
        FROM metric_points JOIN alarms USING (metric_name) WHERE isfinite(metric_value)
        GROUP BY 1, 2, 3, 4
    ), spine AS (
        SELECT alarm_name, resource_name, max(period_start) AS last_filled,
               unnest(generate_series(
                   min(period_start), (SELECT max(ts) FROM metric_points), width
               )) AS period_start
        FROM filled GROUP BY alarm_name, resource_name, width
    )
    SELECT alarm_name, resource_name, period_start, coalesce(n_points, 0) AS n_points, observed,
           CASE alarm_name WHEN 'failed_tasks' THEN coalesce(observed >= 1, false)
                           WHEN 'pending_nodes' THEN coalesce(observed >= 2, false)
                           ELSE coalesce(observed <= 0, true) END AS breaching,
           last_filled
    FROM spine LEFT JOIN filled USING (alarm_name, resource_name, period_start)
"""

PERIOD_STATES = f"""
    SELECT * EXCLUDE last_filled FROM ({_ALL_PERIODS}) WHERE period_start <= last_filled
"""

NOTIFICATIONS = f"""
    SELECT alarm_name, resource_name, period_start, if(breaching, 'ALARM', 'OK') AS new_state,
           observed
    FROM ({_ALL_PERIODS})
    QUALIFY breaching <> lag(breaching, 1, false)
                OVER (PARTITION BY alarm_name, resource_name ORDER BY period_start)
        AND (breaching OR alarm_name = 'failed_tasks')
"""

SUSTAINED_EPISODES = f"""
    SELECT resource_name, min(period_start) AS breach_start,
           breach_start + INTERVAL 30 MINUTE AS alarm_at,
           max(period_start) + INTERVAL 10 MINUTE AS breach_end,
           count(*) AS n_periods, max(observed) AS peak_mean
    FROM (
        SELECT *, count(*) FILTER (NOT breaching)
                      OVER (PARTITION BY resource_name ORDER BY period_start) AS calm_before
        FROM ({_ALL_PERIODS}) WHERE alarm_name = 'pending_nodes'
    )
    WHERE breaching GROUP BY resource_name, calm_before HAVING n_periods >= 3
"""

DAILY_FRESHNESS = """
    WITH spine AS (
        SELECT origin, unnest(generate_series(
            min(landed_at)::DATE, (SELECT max(landed_at)::DATE FROM reviews), INTERVAL 1 DAY
        ))::DATE AS check_day
        FROM reviews GROUP BY origin
    )
    SELECT spine.origin, check_day, count(*) FILTER (landed_at::DATE = check_day) AS n_arrivals,
           n_arrivals = 0 AS breaching, max(landed_at) AS last_arrival,
           (check_day - last_arrival::DATE)::INT AS silent_days
    FROM spine JOIN reviews ON spine.origin = reviews.origin AND landed_at::DATE <= check_day
    GROUP BY spine.origin, check_day
"""

RAW_LAYER_ARRIVAL_GAPS = """
    WITH arrivals AS (
        SELECT DISTINCT bucket_name, created_at FROM lake_objects
        WHERE object_key LIKE 'raw/%' AND object_key NOT LIKE '%/' AND created_at < '2024-03-04'
    )
    SELECT bucket_name, created_at AS gap_start,
           lead(created_at, 1, TIMESTAMP '2024-03-04')
               OVER (PARTITION BY bucket_name ORDER BY created_at) AS gap_end,
           (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds,
           gap_end = '2024-03-04' AS still_open
    FROM arrivals
    QUALIFY gap_end > gap_start + INTERVAL 24 HOUR
"""
