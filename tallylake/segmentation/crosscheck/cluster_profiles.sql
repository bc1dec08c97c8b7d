-- uses: cluster_members
WITH distances AS (
    SELECT *, sqrt(
        coalesce(pow(total_sold_quantity - avg(total_sold_quantity) OVER own, 2)
            / nullif(var_pop(total_sold_quantity) OVER (), 0), 0)
        + coalesce(pow(foc_ratio - avg(foc_ratio) OVER own, 2) / nullif(var_pop(foc_ratio) OVER (), 0), 0)
        + coalesce(pow(total_sold_transactions - avg(total_sold_transactions) OVER own, 2)
            / nullif(var_pop(total_sold_transactions) OVER (), 0), 0)) AS distance
    FROM cluster_members
    WINDOW own AS (PARTITION BY cluster_id)
)
SELECT cluster_id, count(*) AS customer_count, 100 * count(*) / sum(count(*)) OVER () AS pct_customers,
    avg(total_sold_quantity) AS avg_quantity, avg(foc_ratio) AS avg_foc_ratio,
    avg(total_sold_transactions) AS avg_transactions, avg(distance) AS within_cluster_distance
FROM distances
GROUP BY cluster_id
