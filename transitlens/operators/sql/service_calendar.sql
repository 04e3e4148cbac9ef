SELECT DISTINCT CAST(d AS DATE) AS service_date, service_id
FROM service_dim, generate_series(TIMESTAMP '2026-09-28', TIMESTAMP '2026-10-11', INTERVAL 1 DAY) AS g(d)
WHERE [monday, tuesday, wednesday, thursday, friday, saturday, sunday][isodow(d)] = 1
  AND (start_date IS NULL OR start_date <= d) AND (end_date IS NULL OR end_date >= d)
