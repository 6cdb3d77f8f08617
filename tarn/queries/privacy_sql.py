"""DuckDB SQL equivalents of the privacy queries."""

MASKED_NAME = "'ID_' || left(sha256(nome), 8)"

_PEOPLE_AND_MASKS = rf"""
    SELECT *,
        {MASKED_NAME} AS masked_nome,
        CASE WHEN length(cpf_digits) = 11 THEN '***.***.' || cpf_digits[7:9] || '-**'
             ELSE cpf END AS masked_cpf,
        regexp_replace(cnpj, '\p{{Nd}}', '*', 'g') AS masked_cnpj,
        sha256(email) AS masked_email,
        CASE length(phone_digits)
            WHEN 11 THEN '(' || phone_digits[1:2] || ') ****-' || phone_digits[8:11]
            WHEN 10 THEN '(' || phone_digits[1:2] || ') ***-' || phone_digits[7:10]
            ELSE regexp_replace(telefone, '\p{{Nd}}', '*', 'g') END AS masked_telefone,
        CASE WHEN amount <= 0 THEN '0' WHEN amount <= 100 THEN '1-100'
             WHEN amount <= 500 THEN '101-500' WHEN amount <= 1000 THEN '501-1000'
             WHEN amount <= 2000 THEN '1001-2000' WHEN amount <= 5000 THEN '2001-5000'
             WHEN amount <= 10000 THEN '5001-10000'
             WHEN amount IS NOT NULL THEN '10000+' END AS masked_salario
    FROM (
        SELECT *,
            regexp_replace(cpf, '[^0-9]', '', 'g') AS cpf_digits,
            regexp_replace(telefone, '[^0-9]', '', 'g') AS phone_digits,
            regexp_replace(salario, '^[[:space:]]+|[[:space:]]+$', '', 'g') AS amount_text,
            CASE WHEN regexp_full_match(
                amount_text, '(?i)[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity)'
            ) THEN amount_text::DOUBLE END AS amount
        FROM people
    )
"""

MASKED_PEOPLE = f"""
    SELECT person_id, revision, masked_nome AS nome, masked_cpf AS cpf, masked_cnpj AS cnpj,
           masked_email AS email, masked_telefone AS telefone, masked_salario AS salario
    FROM ({_PEOPLE_AND_MASKS})
"""

STRICTLY_MASKED_PEOPLE = f"""
    SELECT person_id, revision,
           'ID_' || left(sha256('demo-salt:' || nome), 16) AS nome,
           sha256('demo-salt:' || email) AS email,
           CASE WHEN length(cpf_digits) <> 11 THEN '***.***.***-**' ELSE masked_cpf END AS cpf
    FROM ({_PEOPLE_AND_MASKS})
"""

MASKED_CUSTOMERS = """
    SELECT c_custkey, 'ID_' || left(sha256(c_name), 8) AS c_name,
           sha256(c_nationkey::VARCHAR) AS c_nationkey,
           CASE WHEN c_acctbal <= 0 THEN '0' WHEN c_acctbal <= 100 THEN '1-100'
                WHEN c_acctbal <= 500 THEN '101-500' WHEN c_acctbal <= 1000 THEN '501-1000'
                WHEN c_acctbal <= 2000 THEN '1001-2000' WHEN c_acctbal <= 5000 THEN '2001-5000'
                WHEN c_acctbal <= 10000 THEN '5001-10000'
                WHEN c_acctbal IS NOT NULL THEN '10000+' END AS c_acctbal,
           c_mktsegment
    FROM customer
"""

MASK_OUTCOMES = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name,
           count(*) FILTER ({name} IS NULL) AS n_null,
           count(*) FILTER ({name} = masked_{name}) AS n_unchanged,
           count(*) FILTER ({name} IS NOT NULL AND masked_{name} IS NULL) AS n_lost,
           count(*) FILTER ({name} <> masked_{name}) AS n_masked,
           count(DISTINCT {name}) AS distinct_before,
           count(DISTINCT masked_{name}) AS distinct_after
    FROM ({_PEOPLE_AND_MASKS})
    """ for name in ("nome", "cpf", "cnpj", "email", "telefone", "salario"))

PSEUDONYM_COLLISIONS = f"""
    SELECT {MASKED_NAME} AS pseudonym, count(DISTINCT nome) AS n_names,
           count(DISTINCT person_id) AS n_people
    FROM people
    GROUP BY pseudonym
    HAVING n_names > 1
"""

REIDENTIFICATION_RISK = f"""
    WITH persons AS (
        FROM ({MASKED_PEOPLE})
        QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY revision DESC) = 1
    ), crowds AS (
        SELECT count(*) AS crowd, concat_ws(
            '+', if(grouping(cpf) = 0, 'cpf', NULL), if(grouping(telefone) = 0, 'telefone', NULL),
            if(grouping(salario) = 0, 'salario', NULL)
        ) AS known_columns
        FROM persons GROUP BY CUBE (cpf, telefone, salario)
    )
    SELECT known_columns, sum(crowd)::BIGINT AS n_people, count(*) AS n_crowds,
           count(*) FILTER (crowd = 1) AS n_alone, sum(if(crowd < 5, crowd, 0))::BIGINT AS n_exposed
    FROM crowds WHERE known_columns <> '' GROUP BY known_columns
"""

CURRENT_PEOPLE = f"""
    WITH loaded AS (
        SELECT *, CASE WHEN landed_at < '2024-01-01' THEN 1
                       WHEN landed_at < '2024-02-01' THEN 2 ELSE 3 END AS load_no
        FROM ({_PEOPLE_AND_MASKS})
    )
    SELECT person_id, revision, masked_nome AS nome, masked_email AS email, masked_cpf AS cpf,
           min(load_no) OVER (PARTITION BY person_id) AS inserted_load, load_no AS updated_load
    FROM loaded
    QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY revision DESC, load_no) = 1
"""

EMAIL_LINKS = """
    SELECT sha256(email) AS email_hash, n_reviews, n_positive,
           coalesce(len(owners), 0) AS n_people,
           CASE WHEN len(owners) = 1 THEN owners[1] END AS person_id
    FROM (
        SELECT email, count(*) AS n_reviews, count(*) FILTER (sentiment = 'positive') AS n_positive
        FROM reviews WHERE email IS NOT NULL GROUP BY email
    )
    LEFT JOIN (SELECT email, list(DISTINCT person_id) AS owners FROM people GROUP BY email)
        USING (email)
"""

SENTIMENT_BY_BAND = f"""
    WITH persons AS (
        SELECT person_id AS person, coalesce(masked_salario, 'unknown') AS band
        FROM ({_PEOPLE_AND_MASKS})
        QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY revision DESC) = 1
    ), usable AS (
        FROM reviews WHERE review IS NOT NULL AND sentiment IN ('positive', 'negative')
    )
    SELECT coalesce(band, 'no_person') AS salary_band,
           count(DISTINCT person) AS n_people,
           count(DISTINCT person) FILTER (record_id IS NOT NULL) AS n_authors,
           count(record_id) AS n_reviews,
           count(*) FILTER (sentiment = 'positive') AS n_positive,
           n_positive / nullif(n_reviews, 0) AS positive_share
    FROM persons FULL JOIN usable ON person = person_id
    GROUP BY salary_band
"""
