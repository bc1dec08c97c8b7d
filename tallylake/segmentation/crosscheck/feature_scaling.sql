-- uses: feature_values
WITH filled AS (SELECT customer_id, feature, coalesce(value, 0) AS raw_value FROM feature_values),
scales AS (
    SELECT feature, avg(raw_value) AS mean, stddev_pop(raw_value) AS deviation,
        quantile_cont(raw_value, [0.25, 0.5, 0.75]) AS q
    FROM filled
    GROUP BY feature
)
SELECT filled.*, (raw_value - mean) / if(deviation = 0, 1, deviation) AS standard_value,
    (raw_value - q[2]) / if(q[3] = q[1], 1, q[3] - q[1]) AS robust_value
FROM filled JOIN scales USING (feature)
