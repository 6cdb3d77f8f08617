"""DuckDB SQL equivalents of the storage and access queries."""

_OBJECTS = """
    SELECT *, DATE '2024-03-04' - created_at::DATE AS age,
           coalesce(
               nullif(regexp_extract(object_key, '^(raw|processed|curated|logs)/', 1), ''), 'other'
           ) AS layer
    FROM lake_objects
"""

_EVENTS = """
    SELECT DISTINCT ON (event_id) *, coalesce(principal.name, 'unknown') AS principal_name,
           if(error_code IS NULL, operation, NULL) AS done
    FROM access_events
"""

_RETENTION_ACTION = """
    CASE WHEN layer = 'raw' AND {age} >= 365 OR layer = 'logs' AND {age} >= 30 THEN 'EXPIRE'
         WHEN layer = 'raw' AND {age} >= 90 THEN 'GLACIER'
         WHEN layer = 'processed' AND {age} >= 60 THEN 'STANDARD_IA' ELSE 'KEEP' END
"""

DAILY_VOLUME = """
    WITH spine AS (
        SELECT bucket_name, unnest(generate_series(
            min(created_at)::DATE, (SELECT max(created_at)::DATE FROM lake_objects), INTERVAL 1 DAY
        ))::DATE AS volume_day
        FROM lake_objects GROUP BY bucket_name
    )
    SELECT bucket_name, volume_day, count(object_id) AS new_objects,
           coalesce(sum(size_bytes), 0)::BIGINT AS new_bytes,
           (sum(new_objects) OVER so_far)::BIGINT AS total_objects,
           (sum(new_bytes) OVER so_far)::BIGINT AS total_bytes
    FROM spine LEFT JOIN (SELECT *, created_at::DATE AS volume_day FROM lake_objects)
        USING (bucket_name, volume_day)
    GROUP BY bucket_name, volume_day
    WINDOW so_far AS (PARTITION BY bucket_name ORDER BY volume_day)
"""

SUPERSEDED_VOLUME = f"""
    SELECT bucket_name, layer, count(*) FILTER (place = 1) AS n_keys,
           count(*) FILTER (place > 1) AS n_superseded,
           coalesce(sum(size_bytes) FILTER (place = 1), 0)::BIGINT AS current_bytes,
           coalesce(sum(size_bytes) FILTER (place > 1), 0)::BIGINT AS superseded_bytes,
           superseded_bytes / nullif(current_bytes + superseded_bytes, 0) AS superseded_share
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY bucket_name, object_key ORDER BY created_at DESC NULLS LAST, object_id DESC
        ) AS place
        FROM ({_OBJECTS})
    )
    GROUP BY bucket_name, layer
"""

RETENTION_PREVIEW = f"""
    SELECT bucket_name, layer, verdict, count(*) AS n_objects,
           coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes,
           count(*) FILTER (verdict <> {_RETENTION_ACTION.format(age="age + 30")}) AS n_changing_soon
    FROM (SELECT *, {_RETENTION_ACTION.format(age="age")} AS verdict FROM ({_OBJECTS}))
    GROUP BY bucket_name, layer, verdict
"""

LISTING_AFTER_LIFECYCLE = f"""
    SELECT object_id, bucket_name, object_key, new_class AS storage_class,
           new_class IS DISTINCT FROM old_class AS moved
    FROM (
        SELECT *, storage_class AS old_class, {_RETENTION_ACTION.format(age="age")} AS verdict,
               if(verdict = 'KEEP' OR old_class = 'GLACIER', old_class, verdict) AS new_class
        FROM ({_OBJECTS})
    )
    WHERE verdict <> 'EXPIRE'
"""

RETAINED_LOG_DAYS = """
    SELECT log_day, (DATE '2024-03-04' - log_day)::INT AS age_days, age_days >= 30 AS expired,
           count(*) AS lines_before, if(expired, 0, lines_before) AS lines_after
    FROM log_lines GROUP BY log_day
"""

DAILY_ACCESS = f"""
    SELECT event_time::DATE AS access_day, principal_name, coalesce(layer, 'unknown') AS layer,
           count(*) AS n_events, count(*) FILTER (done = 'GetObject') AS n_reads,
           count(*) FILTER (done = 'PutObject') AS n_writes,
           count(*) FILTER (done = 'DeleteObject') AS n_deletes,
           count(*) FILTER (error_code = 'AccessDenied') AS n_denied,
           coalesce(sum(bytes_moved) FILTER (done = 'GetObject'), 0)::BIGINT AS bytes_read
    FROM ({_EVENTS}) LEFT JOIN ({_OBJECTS}) USING (object_id)
    GROUP BY 1, 2, 3
"""

RAW_OBJECT_TRAIL = f"""
    SELECT object_id, count(*) FILTER (done = 'GetObject') AS n_reads,
           count(DISTINCT principal_name) FILTER (done = 'GetObject') AS n_readers,
           max(event_time) FILTER (done = 'GetObject') AS last_read_at,
           last(principal_name ORDER BY event_time, event_id) FILTER (done = 'GetObject')
               AS last_reader,
           count(*) FILTER (error_code = 'AccessDenied') AS n_denied
    FROM ({_OBJECTS}) LEFT JOIN ({_EVENTS}) USING (object_id)
    WHERE layer = 'raw' GROUP BY object_id
"""
