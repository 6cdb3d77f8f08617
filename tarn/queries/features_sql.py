"""DuckDB reference SQL for min-max scaling."""

SCALED_ELEMENTS = """
    WITH elements AS (
        SELECT vec_id, (generate_subscripts(embedding, 1) - 1)::INT AS dim,
               unnest(embedding)::DOUBLE AS x
        FROM embeddings
        WHERE len(list_filter(embedding, lambda e: isfinite(e))) = len(embedding)
    )
    SELECT vec_id, dim, min(x) OVER (PARTITION BY dim) AS dim_min,
           max(x) OVER (PARTITION BY dim) AS dim_max,
           if(dim_min = dim_max, 0.5, (x - dim_min) / (dim_max - dim_min)) AS scaled
    FROM elements
"""
