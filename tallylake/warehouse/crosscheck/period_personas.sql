SELECT customer_id, period_key, cluster_id,
    CASE
        WHEN cluster_id IS NULL THEN 'Not Active'
        WHEN cluster_id BETWEEN 0 AND 2 THEN ['Loyalists', 'Potentials', 'Champions'][cluster_id + 1]
        ELSE 'Cluster ' || cluster_id
    END AS persona
FROM cluster_history
QUALIFY row_number() OVER (PARTITION BY customer_id, period_key ORDER BY assigned_at DESC) = 1
