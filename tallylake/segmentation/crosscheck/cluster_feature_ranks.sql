-- uses: feature_values, current_personas
WITH ranked AS (
    SELECT cluster_id, feature, avg(value) AS mean_value,
        row_number() OVER (PARTITION BY feature ORDER BY avg(value) DESC, cluster_id)::INT AS feature_rank
    FROM feature_values JOIN current_personas USING (customer_id)
    WHERE cluster_id IS NOT NULL AND feature IN (
        'total_sold_quantity', 'foc_ratio', 'total_sold_transactions', 'active_materials_count', 'avg_transaction_size')
    GROUP BY cluster_id, feature
)
SELECT *,
    ['Excellent', 'Good', 'Needs Improvement'][least(feature_rank, 3) * if(feature = 'foc_ratio', -1, 1)]
        AS performance,
    ['Low', 'Medium', 'High'][1 + CASE feature
        WHEN 'avg_transaction_size' THEN (mean_value > 50)::INT + (mean_value > 100)::INT
        WHEN 'active_materials_count' THEN (mean_value > 2)::INT + (mean_value > 5)::INT
        WHEN 'foc_ratio' THEN (mean_value >= 0.1)::INT + (mean_value >= 0.3)::INT
    END] AS band
FROM ranked
