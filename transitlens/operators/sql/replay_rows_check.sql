SELECT 'replay_has_rows' AS "check", CASE WHEN count(*) > 0 THEN 0 ELSE 1 END AS violations, count(*) > 0 AS passed
FROM rt_update_log WHERE ingested_date = DATE '2026-10-05'
