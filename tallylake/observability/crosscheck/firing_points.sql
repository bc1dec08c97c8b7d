-- uses: usable_points
WITH assessed AS (
    SELECT *, sum(CASE comparison
        WHEN '>' THEN value > threshold WHEN '<' THEN value < threshold WHEN '>=' THEN value >= threshold
        WHEN '<=' THEN value <= threshold WHEN '==' THEN value = threshold WHEN '!=' THEN value != threshold
        ELSE false END::INT) OVER (PARTITION BY rule_id, worker_id ORDER BY place) AS breaches,
        greatest(datapoints_to_alarm, 1) AS needed
    FROM usable_points JOIN alert_rules USING (metric_name)
    WHERE enabled
)
SELECT p.rule_id, p.worker_id, p.point_id, p.ts, p.value, p.severity, p.place,
    coalesce(oldest.ts >= p.ts - to_seconds(p.evaluation_period), false)
        AND p.breaches - coalesce(earlier.breaches, 0) = p.needed AS firing
FROM assessed p
LEFT JOIN assessed oldest
    ON oldest.rule_id = p.rule_id AND oldest.worker_id = p.worker_id AND oldest.place = p.place - p.needed + 1
LEFT JOIN assessed earlier
    ON earlier.rule_id = p.rule_id AND earlier.worker_id = p.worker_id AND earlier.place = p.place - p.needed
