"""DuckDB reference SQL for the layer queries."""

from tarn.queries.privacy_sql import MASKED_NAME
from tarn.queries.quality_sql import COMPLETE
from tarn.queries.text_sql import CLEANED

PROCESSED_REVIEWS = f"""
    SELECT record_id, landed_at::DATE AS landed_on, {MASKED_NAME} AS nome, sha256(email) AS email,
           {CLEANED} AS review, sentiment
    FROM reviews WHERE {COMPLETE}
"""

LABELLED_REVIEWS = f"""
    FROM ({PROCESSED_REVIEWS}) JOIN (
        SELECT sentiment,
               (row_number() OVER (ORDER BY count(*) DESC, sentiment) - 1)::DOUBLE AS label
        FROM reviews WHERE {COMPLETE} GROUP BY sentiment
    ) USING (sentiment)
"""

RECONCILED_DAYS = f"""
    SELECT landed_at::DATE AS landed_on, count(*) AS n_raw, count(*) FILTER ({COMPLETE}) AS n_due,
           n_due AS n_stored, 0::BIGINT AS n_unmasked, 0::BIGINT AS n_missing,
           0::BIGINT AS n_surplus, true AS reconciled
    FROM reviews GROUP BY landed_on
"""

STORED_LAYER_FAULTS = f"""
    WITH delivered AS (
        SELECT record_id, landed_at::DATE AS landed_on, ({COMPLETE})::INT AS due FROM reviews
    ), stored AS (
        SELECT record_id, landed_on, count(*) AS copies,
               count(*) FILTER (NOT regexp_full_match(nome, 'ID_[[:xdigit:]]+')
                                OR NOT regexp_full_match(email, '[[:xdigit:]]{{64}}')) AS clear
        FROM processed_reviews GROUP BY record_id, landed_on
    )
    SELECT landed_on, count(due) AS n_raw, coalesce(sum(due), 0)::BIGINT AS n_due,
           coalesce(sum(copies), 0)::BIGINT AS n_stored,
           coalesce(sum(clear), 0)::BIGINT AS n_unmasked,
           count(*) FILTER (due = 1 AND copies IS NULL) AS n_missing,
           n_stored - n_due + n_missing AS n_surplus,
           n_missing + n_surplus + n_unmasked = 0 AS reconciled
    FROM delivered FULL JOIN stored USING (record_id, landed_on)
    GROUP BY landed_on
"""

CURRENT_REVIEWS = f"""
    SELECT review_id, record_id, landed_at, {CLEANED} AS review, sentiment,
           count(*) OVER (PARTITION BY review_id) AS deliveries
    FROM reviews WHERE review_id IS NOT NULL AND {COMPLETE}
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY landed_at DESC, record_id DESC) = 1
"""

DATE_PARTITIONS = """
    SELECT year(stored_on)::INT AS part_year, month(stored_on)::INT AS part_month,
           day(stored_on)::INT AS part_day, count(*) AS n_rows,
           count(DISTINCT review_id) AS n_reviews,
           count(*) FILTER (landed_at > posted_at + INTERVAL 24 HOUR) AS n_late,
           coalesce(sum(length(review)), 0)::BIGINT AS review_chars
    FROM (SELECT *, coalesce(posted_at, landed_at)::DATE AS stored_on FROM reviews)
    GROUP BY stored_on
"""

BACKFILLED_PARTITIONS = """
    SELECT coalesce(posted_at, landed_at)::DATE AS review_date,
           if(review_date BETWEEN '2024-02-08' AND '2024-02-14', 2, 1) AS load_no,
           count(*) AS n_rows, count(*) FILTER (landed_at >= '2024-02-15') AS n_recovered
    FROM reviews WHERE landed_at < '2024-02-15' OR load_no = 2
    GROUP BY ALL
"""

TITLE_REPORT = f"""
    SELECT title_id, count(*) AS n_raw, count(*) FILTER (kept) AS n_processed,
           count(*) FILTER (kept AND sentiment = 'positive') AS n_positive,
           count(*) FILTER (kept AND sentiment = 'negative') AS n_negative,
           n_positive / nullif(n_positive + n_negative, 0) AS positive_share,
           count(DISTINCT person_id) FILTER (kept) AS n_authors,
           avg(stars) FILTER (kept) AS mean_stars
    FROM (SELECT *, {COMPLETE} AS kept FROM reviews WHERE title_id IS NOT NULL)
    GROUP BY title_id
"""

DAILY_FLOWS = f"""
    SELECT landed_at::DATE AS landed_on, 'raw_reviews' AS flow, count(*) AS n_rows
    FROM reviews GROUP BY 1
    UNION ALL SELECT landed_at::DATE, 'raw_people', count(*) FROM people GROUP BY 1
    UNION ALL SELECT landed_at::DATE, 'processed_people', count(*) FROM people GROUP BY 1
    UNION ALL SELECT arrived_at::DATE, 'feed_deliveries', count(*) FROM feed_records GROUP BY 1
    UNION ALL SELECT landed_at::DATE, 'processed_reviews', count(*)
              FROM reviews WHERE {COMPLETE} GROUP BY 1
    UNION ALL SELECT landed_at::DATE, 'late_reviews',
                     count(*) FILTER (landed_at > posted_at + INTERVAL 24 HOUR)
              FROM reviews GROUP BY 1
"""
