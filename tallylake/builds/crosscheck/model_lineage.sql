-- uses: build_nodes
WITH RECURSIVE models AS (
    SELECT build_id, node_id, depends_on FROM build_nodes
    WHERE file_name = 'manifest.json' AND resource_type = 'model' AND node_id IS NOT NULL
),
edges AS (
    SELECT * FROM (SELECT build_id, node_id, unnest(depends_on) AS parent FROM models) listed
    SEMI JOIN models ON models.build_id = listed.build_id AND models.node_id = parent
),
reaches AS (
    SELECT * FROM edges
    UNION
    SELECT r.build_id, r.node_id, e.parent
    FROM reaches r JOIN edges e ON e.build_id = r.build_id AND e.node_id = r.parent
),
blocked AS (
    SELECT r.build_id, r.node_id FROM reaches r
    JOIN reaches looped ON looped.build_id = r.build_id AND looped.node_id = r.parent AND looped.parent = r.parent
),
paths AS (
    SELECT build_id, node_id, node_id AS reached, 0 AS steps FROM models ANTI JOIN blocked USING (build_id, node_id)
    UNION
    SELECT p.build_id, p.node_id, e.parent, steps + 1
    FROM paths p JOIN edges e ON e.build_id = p.build_id AND e.node_id = p.reached
)
SELECT build_id, node_id, coalesce(above, 0) AS upstream_models, coalesce(below, 0) AS downstream_models,
    coalesce(looped, false) AS in_cycle, build_level
FROM models
LEFT JOIN (
    SELECT build_id, node_id, count(*) FILTER (parent != node_id) AS above, bool_or(parent = node_id) AS looped
    FROM reaches GROUP BY ALL
) USING (build_id, node_id)
LEFT JOIN (
    SELECT build_id, parent AS node_id, count(*) AS below FROM reaches r WHERE r.parent != r.node_id GROUP BY 1, 2
) USING (build_id, node_id)
LEFT JOIN (SELECT build_id, node_id, max(steps) AS build_level FROM paths GROUP BY ALL) USING (build_id, node_id)
