-- uses: model_catalog
SELECT build_id, layer, count(*) AS models, sum(row_count)::BIGINT AS row_count, sum(len(tests))::BIGINT AS tests,
    count(*) FILTER (len(tests) = 0) AS untested_models, count(*) FILTER (NOT name_ok) AS misnamed_models,
    coalesce(list(model_name ORDER BY model_name) FILTER (model_name IS NOT NULL), []) AS model_names
FROM model_catalog
GROUP BY build_id, layer
