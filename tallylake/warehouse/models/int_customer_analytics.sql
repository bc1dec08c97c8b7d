-- The medians are read off a count per order size, so a large account's orders never meet in one task. Its
-- different sizes are few: d different positive integers add up to at least d * d / 2 units.
WITH sizes AS (
    SELECT
        customer_id,
        quantity,
        count_if(transaction_type = 'sold') AS sold,
        count_if(transaction_type = 'foc') AS foc,
        max(transaction_date) AS last_activity
    FROM $int_transactions_unified
    GROUP BY customer_id, quantity
),
ranked AS (
    SELECT
        *,
        2 * sum(sold) OVER so_far - sum(sold) OVER customer AS sold_past_middle,
        2 * sum(foc) OVER so_far - sum(foc) OVER customer AS foc_past_middle
    FROM sizes
    WINDOW
        customer AS (
            PARTITION BY customer_id ORDER BY quantity ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING),
        so_far AS (PARTITION BY customer_id ORDER BY quantity ROWS UNBOUNDED PRECEDING)
),
totals AS (
    SELECT
        customer_id,
        sum(sold * quantity) AS sold_quantity,
        sum(foc * quantity) AS foc_quantity,
        sum(sold) AS sold_transactions,
        sum(foc) AS foc_transactions,
        min(quantity) FILTER (WHERE sold > 0 AND sold_past_middle >= 0) / 2
            + min(quantity) FILTER (WHERE sold_past_middle > 0) / 2 AS median_sold_order_size,
        min(quantity) FILTER (WHERE foc > 0 AND foc_past_middle >= 0) / 2
            + min(quantity) FILTER (WHERE foc_past_middle > 0) / 2 AS median_foc_order_size,
        max(last_activity) AS last_activity
    FROM ranked
    GROUP BY customer_id
)
SELECT
    customer_id,
    coalesce(sold_quantity, 0) AS total_sold_quantity,
    coalesce(foc_quantity, 0) AS total_foc_quantity,
    coalesce(sold_transactions, 0) AS total_sold_transactions,
    coalesce(foc_transactions, 0) AS total_foc_transactions,
    coalesce(foc_quantity / (DOUBLE(sold_quantity) + foc_quantity), 0D) AS foc_ratio,
    foc_ratio > $foc_threshold AS foc_dependent,
    median_sold_order_size,
    median_foc_order_size,
    last_activity
FROM $stg_customers
LEFT JOIN totals USING (customer_id)
