-- uses: log_events
SELECT ts::DATE AS check_date, coalesce(component, 'unknown') AS component, event_type, count(*) AS total,
    count(*) FILTER (lower(status) IN ('pass', 'passed')) AS passed,
    count(*) FILTER (lower(status) IN ('fail', 'failed')) AS failed,
    count(*) FILTER (lower(status) IN ('warn', 'warning')) AS warnings,
    100 * passed / total AS success_pct, if(failed = 0, 'PASSED', 'FAILED') AS overall_status
FROM log_events
WHERE event_type IN ('quality_check', 'test_execution')
GROUP BY 1, 2, 3
