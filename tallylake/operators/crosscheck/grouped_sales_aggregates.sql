SELECT customer_id, year, count(quantity) AS quantity_count, coalesce(sum(quantity), 0)::BIGINT AS quantity_sum,
    min(quantity) AS quantity_min, max(quantity) AS quantity_max, avg(quantity) AS quantity_mean,
    median(quantity) AS quantity_median, stddev_samp(quantity) AS quantity_std,
    count(DISTINCT material_code) AS material_codes
FROM raw_sales_quantity
WHERE customer_id IS NOT NULL AND year IS NOT NULL
GROUP BY customer_id, year
