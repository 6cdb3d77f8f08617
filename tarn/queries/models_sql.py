"""DuckDB reference SQL for the star-rating baselines."""

_RATED = (
    "FROM reviews WHERE stars IS NOT NULL AND sentiment IN ('positive', 'negative')"
)

STAR_SCORES = f"""
    WITH cells AS (
        SELECT min_stars, count(*) AS n_rows,
               count(*) FILTER (stars >= min_stars AND sentiment = 'positive') AS up,
               count(*) FILTER (stars < min_stars AND sentiment = 'negative') AS down,
               count(*) FILTER (sentiment = 'positive') / n_rows AS positive_share,
               n_rows - up - down AS wrong
        FROM (SELECT *, unnest([2, 3, 4, 5]) AS min_stars {_RATED})
        GROUP BY min_stars
    )
    SELECT min_stars, n_rows, up + down AS n_correct, 100 * n_correct / n_rows AS accuracy,
           positive_share * 2 * up / greatest(2 * up + wrong, 1)
               + (1 - positive_share) * 2 * down / greatest(2 * down + wrong, 1) AS weighted_f1,
           left(accuracy::VARCHAR, 5) AS result_text
    FROM cells
"""

STAR_CONFUSION = f"""
    SELECT origin, class_name,
           count(*) FILTER (sentiment = class_name AND predicted = class_name) AS tp,
           count(*) FILTER (sentiment <> class_name AND predicted = class_name) AS fp,
           count(*) FILTER (sentiment = class_name AND predicted <> class_name) AS fn,
           count(*) - tp - fp - fn AS tn,
           tp / greatest(tp + fp, 1) AS precision_score, tp / greatest(tp + fn, 1) AS recall_score,
           2 * tp / greatest(2 * tp + fp + fn, 1) AS f1_score
    FROM (
        SELECT *, if(stars >= 4, 'positive', 'negative') AS predicted,
               unnest(['positive', 'negative']) AS class_name {_RATED}
    )
    GROUP BY origin, class_name
"""
