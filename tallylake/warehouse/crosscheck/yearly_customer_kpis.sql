-- uses: stg_customers, monthly_totals, period_personas
WITH active AS (
    SELECT customer_id, coalesce(country_std, 'UNKNOWN') AS country_std, period_key // 100 AS sales_year,
        sum(sold_quantity) AS quantity
    FROM monthly_totals JOIN stg_customers USING (customer_id)
    WHERE sold_transactions > 0
    GROUP BY ALL
),
years AS (
    SELECT a.country_std, a.sales_year, count(*) AS active_customers, avg(a.quantity) AS avg_sold_quantity,
        count(earlier.customer_id) AS retained_customers, count(*) FILTER (cluster_id = 2) / count(*) AS champion_share
    FROM active a
    LEFT JOIN active earlier ON earlier.customer_id = a.customer_id AND earlier.sales_year = a.sales_year - 1
    ASOF LEFT JOIN period_personas p ON p.customer_id = a.customer_id AND a.sales_year * 100 + 12 >= p.period_key
    GROUP BY a.country_std, a.sales_year
)
SELECT y.*, y.retained_customers / earlier.active_customers AS retention_rate
FROM years y LEFT JOIN years earlier ON earlier.country_std = y.country_std AND earlier.sales_year = y.sales_year - 1
