-- Serves both quantity tables. Bad rows are flagged, not dropped: an invalid delivery withdraws an earlier one.
SELECT
    *,
    customer_id IS NOT NULL AND period_key IS NOT NULL AND material_id IS NOT NULL
        AND coalesce(quantity > 0, false) AS is_valid
FROM (
    SELECT
        '$transaction_type' AS transaction_type,
        $id_column AS transaction_id,
        customer_id,
        if($year_is_valid AND $month_is_valid, INT(year * 100 + month), NULL) AS period_key,
        if($year_is_valid AND $month_is_valid, make_date(INT(year), INT(month), 1), NULL) AS transaction_date,
        $material_id AS material_id,
        $quantity_column AS quantity,
        loaded_at
    FROM $deliveries
)
