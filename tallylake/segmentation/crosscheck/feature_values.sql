-- uses: customer_features
SELECT customer_id, feature, value
FROM (SELECT customer_id, COLUMNS(* EXCLUDE customer_id)::DOUBLE FROM customer_features)
UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE customer_id)))
