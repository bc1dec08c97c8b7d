-- uses: persona_kpis
WITH measured AS (
    SELECT persona,
        unnest(['customer_count', 'total_quantity', 'avg_quantity', 'avg_foc_ratio', 'avg_transactions']) AS kpi,
        unnest([customer_count, total_quantity, avg_quantity, avg_foc_ratio, avg_transactions]) AS value
    FROM persona_kpis
)
SELECT *,
    row_number() OVER (PARTITION BY kpi ORDER BY value * if(kpi = 'avg_foc_ratio', 1, -1), persona)::INT AS kpi_rank,
    ['best', 'second', 'rest'][least(kpi_rank, 3)] AS tier
FROM measured
