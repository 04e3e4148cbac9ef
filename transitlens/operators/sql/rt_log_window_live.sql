SELECT * FROM rt_log_typed WHERE fetched_date >= DATE '2026-10-05'
