-- uses: log_events
SELECT coalesce(component, 'unknown') AS component, ts::DATE AS event_date,
    count(*) FILTER (event_type = 'cache_hit_disk') AS disk_hits,
    count(*) FILTER (event_type = 'cache_hit') + disk_hits AS hits,
    count(*) FILTER (event_type = 'cache_miss') AS misses, count(*) FILTER (event_type = 'cache_eviction') AS evictions,
    100 * hits / greatest(hits + misses, 1) AS hit_pct
FROM log_events
WHERE starts_with(event_type, 'cache_')
GROUP BY 1, 2
