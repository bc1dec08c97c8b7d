-- uses: model_test_suite
SELECT category, count(*) AS checks, count(*) FILTER (failures = 0) AS passed, count(*) FILTER (failures > 0) AS failed,
    100 * passed / checks AS success_pct, if(failed = 0, 'PASSED', 'FAILED') AS overall_status
FROM model_test_suite
GROUP BY category
