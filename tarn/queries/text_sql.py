"""DuckDB SQL equivalents of the text queries."""

from tarn.queries.quality_sql import COMPLETE

_NON_NEWLINE_CHAR = r"[^\n\r\x{85}\x{2028}\x{2029}]"
_UNTAGGED = f"regexp_replace(review, '<{_NON_NEWLINE_CHAR}*/>', '', 'g')"

_LETTERS = f"regexp_replace({_UNTAGGED}, '[^A-Za-z ]', '', 'g')"
CLEANED = f"lower(regexp_replace({_LETTERS}, ' +', ' ', 'g'))"

DOCUMENTS = f"""
    SELECT *, regexp_extract_all({CLEANED}, '[a-z]+') AS words,
           list_filter(words, lambda w: NOT list_contains(stop_list, w)) AS terms
    FROM (SELECT *, (SELECT coalesce(list(word), []) FROM stop_words) AS stop_list FROM reviews)
    WHERE {COMPLETE}
"""

OCCURRENCES = (
    f"SELECT record_id, landed_at, sentiment, unnest(terms) AS term FROM ({DOCUMENTS})"
)

_N_DOCUMENTS = f"(SELECT count(*) FROM reviews WHERE {COMPLETE})"

CLEANED_REVIEWS = f"""
    SELECT record_id, {CLEANED} AS clean_review,
           (length(review) - length({_UNTAGGED}))::INT AS tag_chars
    FROM reviews
"""

WORD_PRESERVING_CLEANED_REVIEWS = f"""
    SELECT record_id, coalesce(lower(array_to_string(words, ' ')), '') AS clean_review,
           len(words)::INT AS n_words,
           len(regexp_extract_all({CLEANED}, '[a-z]+'))::INT AS n_words_standard
    FROM (
        SELECT *, regexp_extract_all(
            regexp_replace(review, '<{_NON_NEWLINE_CHAR}*?/>', ' ', 'g'), '[A-Za-z]+'
        ) AS words
        FROM reviews WHERE review IS NOT NULL
    )
"""

TOKENS = f"SELECT record_id, words, terms AS filtered FROM ({DOCUMENTS})"

TERM_WEIGHTS = f"""
    SELECT *, tf * ln(({_N_DOCUMENTS} + 1) / (df + 1)) AS tfidf
    FROM (
        SELECT record_id, term, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df
        FROM ({OCCURRENCES}) GROUP BY record_id, term
    )
"""

VOCABULARY = f"""
    SELECT term, count(DISTINCT record_id) AS df, count(*) AS n_occurrences,
           CASE WHEN min(landed_at) < '2024-01-01' THEN 1
                WHEN min(landed_at) < '2024-02-01' THEN 2 ELSE 3 END AS first_load,
           ln(({_N_DOCUMENTS} + 1) / (df + 1)) AS idf
    FROM ({OCCURRENCES}) GROUP BY term
"""

DISCRIMINATIVE_TERMS = f"""
    WITH counts AS (
        SELECT term,
               count(DISTINCT record_id) FILTER (sentiment = 'positive') AS up,
               count(DISTINCT record_id) FILTER (sentiment = 'negative') AS down,
               (SELECT greatest(count(review), 1) FROM reviews WHERE sentiment = 'positive') AS ups,
               (SELECT greatest(count(review), 1) FROM reviews WHERE sentiment = 'negative')
                   AS downs
        FROM ({OCCURRENCES}) GROUP BY term
    ), sides(sentiment, term, n_with, n_other, own_size, other_size) AS (
        SELECT 'positive', term, up, down, ups, downs FROM counts
        UNION ALL SELECT 'negative', term, down, up, downs, ups FROM counts
    )
    SELECT sentiment, term,
           row_number() OVER (
               PARTITION BY sentiment ORDER BY n_with * other_size - n_other * own_size DESC, term
           )::INT AS place,
           n_with, n_other, n_with / own_size - n_other / other_size AS share_gap
    FROM sides WHERE n_with * other_size > n_other * own_size
    QUALIFY place <= 100
"""
