WITH cleaned AS (
    SELECT
        customer_id,
        nullif(regexp_replace(trim(first_name), '  +', ' '), '') AS first_name,
        nullif(regexp_replace(trim(last_name), '  +', ' '), '') AS last_name,
        nullif(regexp_replace(trim(company), '  +', ' '), '') AS company,
        nullif(regexp_replace(trim(country), '  +', ' '), '') AS country,
        if($email_is_valid, lower(trim(email)), NULL) AS email_clean
    FROM $raw_customer
)
SELECT
    customer_id,
    first_name,
    last_name,
    nullif(concat_ws(' ', first_name, last_name), '') AS full_name,
    company,
    email_clean,
    upper(country) AS country_std,
    INT(email_clean IS NULL) AS email_missing_flag,
    INT(company IS NULL) AS company_missing_flag
FROM cleaned
