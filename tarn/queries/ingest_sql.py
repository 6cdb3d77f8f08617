"""DuckDB reference SQL for the single-line CSV queries and partition discovery."""

_FIELD = '"(?:[^"]|"")*"|[^,"][^,]*|'
_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Parse each line into unquoted fields (NULL if malformed). Strip the byte-order mark from headers.
_SPLIT_LINES = rf"""
    SELECT *,
        bool_or(is_header AND translate(text, '{_ALPHABET}', lower('{_ALPHABET}'))
                = 'review,sentiment') OVER (PARTITION BY file_id) AS header_ok,
        CASE WHEN regexp_full_match(text || ',', '(?:(?:{_FIELD}),)*') THEN list_transform(
            regexp_extract_all(text || ',', '({_FIELD}),', 1),
            lambda f: if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
        ) END AS fields
    FROM (
        SELECT file_id, line_no, line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
               if(is_header, regexp_replace(line_text, '^\x{{FEFF}}', ''), line_text) AS text
        FROM review_lines
    )
"""

SINGLE_LINE_RECORDS = f"""
    SELECT file_id, line_no, nullif(fields[1], '') AS review, nullif(fields[2], '') AS sentiment
    FROM ({_SPLIT_LINES}) WHERE header_ok AND NOT is_header AND len(fields) = 2
"""

FILE_REPORT = f"""
    SELECT file_id, header_ok, count(kind) AS n_lines,
           count(*) FILTER (kind = 'blank') AS n_blank,
           count(*) FILTER (kind = 'malformed') AS n_malformed,
           count(*) FILTER (kind = 'incomplete') AS n_incomplete,
           count(*) FILTER (kind = 'complete') AS n_complete,
           count(*) FILTER (kind = 'complete' AND fields[2] NOT IN ('positive', 'negative'))
               AS n_odd_sentiment
    FROM (
        SELECT *, CASE WHEN is_header THEN NULL WHEN text = '' THEN 'blank'
                       WHEN len(fields) IS DISTINCT FROM 2 THEN 'malformed'
                       WHEN list_contains(fields, '') THEN 'incomplete'
                       ELSE 'complete' END AS kind
        FROM ({_SPLIT_LINES})
    )
    GROUP BY file_id, header_ok
"""

CSV_SCHEMAS = rf"""
    WITH cells AS (
        SELECT file_id, is_header, len(fields) AS width,
               generate_subscripts(fields, 1)::INT AS ordinal, unnest(fields) AS cell
        FROM ({_SPLIT_LINES}) WHERE text <> ''
    )
    SELECT file_id, ordinal,
           translate(header.cell, '{_ALPHABET}', lower('{_ALPHABET}')) AS column_name,
           CASE WHEN bool_and(regexp_full_match(body.cell, '-?\d{{1,18}}')) THEN 'bigint'
                WHEN bool_and(regexp_full_match(body.cell, '-?\d+(\.\d+)?')) THEN 'double'
                ELSE 'string' END AS data_type,
           count(body.cell) AS n_values
    FROM (FROM cells WHERE is_header) AS header
    LEFT JOIN (FROM cells WHERE NOT is_header AND cell <> '') AS body
        USING (file_id, width, ordinal)
    GROUP BY file_id, ordinal, header.cell
"""

LISTED_PARTITIONS = r"""
    WITH current AS (
        SELECT *, regexp_extract(
            object_key,
            '(?s)^(raw|processed|curated)/(.+)/year=(\d{4})/month=(\d\d?)/day=(\d\d?)/[^/]+$',
            ['layer', 'dataset', 'y', 'm', 'd']
        ) AS part
        FROM lake_objects
        QUALIFY row_number() OVER (
            PARTITION BY bucket_name, object_key ORDER BY created_at DESC NULLS LAST, object_id DESC
        ) = 1
    )
    SELECT bucket_name, part.layer, part.dataset,
           try_cast(concat_ws('-', part.y, part.m, part.d) AS DATE) AS partition_date,
           count(*) AS n_files, coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes,
           max(created_at) AS last_created_at
    FROM current WHERE partition_date IS NOT NULL AND part.y <> '0000'
    GROUP BY ALL
"""
