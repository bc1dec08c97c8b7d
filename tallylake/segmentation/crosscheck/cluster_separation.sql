-- uses: monthly_totals, period_personas
WITH bought AS (
    SELECT p.period_key, p.customer_id, cluster_id, material_id, sum(sold_quantity) AS s, sum(sold_transactions) AS n,
        sum(foc_quantity) / sum(sold_quantity + foc_quantity) AS r
    FROM period_personas p SEMI JOIN raw_customer USING (customer_id)
    LEFT JOIN monthly_totals t ON t.customer_id = p.customer_id AND t.period_key <= p.period_key
    WHERE cluster_id IS NOT NULL
    GROUP BY ALL
),
coordinates AS (
    SELECT period_key, customer_id, cluster_id, unnest([1, 2, 3]) AS axis,
        coalesce(unnest([sum(s)::DOUBLE, sum(s * r) / nullif(sum(s), 0), sum(n)::DOUBLE]), 0) AS x
    FROM bought
    GROUP BY period_key, customer_id, cluster_id
),
scaled AS (
    SELECT *, coalesce((x - avg(x) OVER whole) / nullif(stddev_pop(x) OVER whole, 0), 0) AS z
    FROM coordinates
    WINDOW whole AS (PARTITION BY period_key, axis)
),
centred AS (SELECT *, avg(z) OVER (PARTITION BY period_key, axis, cluster_id) AS centre FROM scaled)
SELECT period_key, count(DISTINCT customer_id) AS customers, count(DISTINCT cluster_id)::INT AS clusters,
    sum(pow(z - centre, 2)) AS wcss, sum(centre * centre) AS bcss,
    if(clusters > 1 AND wcss > 0, (bcss / (clusters - 1)) / (wcss / (customers - clusters)), NULL) AS calinski_harabasz
FROM centred
GROUP BY period_key
