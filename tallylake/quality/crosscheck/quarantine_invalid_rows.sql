-- uses: raw_deliveries
SELECT *, flatten([
    if(customer_id IS NULL, ['missing_customer'], []),
    if(year IS NULL OR year < 2020 OR year > 2024, ['bad_year'], []),
    if(month IS NULL OR month < 1 OR month > 12, ['bad_month'], []),
    if(regexp_full_match(material_code, ' *[Mm][Aa][Tt]-[0-9]{1,9} *'), [], ['bad_material']),
    if(quantity IS NULL OR quantity <= 0, ['bad_quantity'], [])
]) AS reasons
FROM raw_deliveries
WHERE len(reasons) > 0
