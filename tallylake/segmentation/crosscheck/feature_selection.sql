-- uses: feature_values
WITH assessed AS (
    SELECT feature, var_pop(coalesce(value, 0)) AS variance, list_position([
        'total_sold_quantity', 'foc_ratio', 'total_sold_transactions', 'active_materials_count',
        'material_concentration', 'max_foc_ratio', 'avg_transaction_size'], feature) AS preference
    FROM feature_values
    GROUP BY feature
),
listed AS (
    SELECT feature, row_number() OVER (ORDER BY preference NULLS LAST, feature)::INT AS hybrid_position
    FROM assessed WHERE preference <= 3 OR variance > 0.01
    QUALIFY hybrid_position <= 10
)
SELECT feature, variance, coalesce(preference <= 3, false) AS business, variance > 0.01 AS statistical, hybrid_position
FROM assessed LEFT JOIN listed USING (feature)
