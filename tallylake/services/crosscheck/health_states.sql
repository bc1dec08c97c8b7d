WITH RECURSIVE checks AS (
    SELECT check_id, worker_id, ts, passed, row_number() OVER (PARTITION BY worker_id ORDER BY ts, check_id) AS place
    FROM worker_checks
    WHERE passed IS NOT NULL
),
walk AS (
    SELECT *, 0::BIGINT AS earlier, (NOT passed)::BIGINT AS failures FROM checks WHERE place = 1
    UNION ALL
    SELECT c.*, w.failures, CASE WHEN NOT c.passed THEN w.failures + 1 WHEN w.failures < 3 THEN w.failures ELSE 0 END
    FROM walk w JOIN checks c ON c.worker_id = w.worker_id AND c.place = w.place + 1
)
SELECT * FROM walk
