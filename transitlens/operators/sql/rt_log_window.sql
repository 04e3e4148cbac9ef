SELECT * FROM rt_log_typed WHERE ingested_date = DATE '2026-10-05'
