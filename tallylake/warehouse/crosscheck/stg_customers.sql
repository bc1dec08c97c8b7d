WITH cleaned AS (
    SELECT customer_id, nullif(trim(regexp_replace(COLUMNS(* EXCLUDE customer_id), ' +', ' ', 'g'), ' '), '') AS "\0"
    FROM raw_customer
)
SELECT customer_id, first_name, last_name,
    coalesce(first_name || ' ' || last_name, first_name, last_name) AS full_name,
    company,
    CASE WHEN regexp_full_match(email, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}') THEN lower(email)
    END AS email_clean,
    upper(country) AS country_std,
    (email_clean IS NULL)::INT AS email_missing_flag,
    (company IS NULL)::INT AS company_missing_flag
FROM cleaned
