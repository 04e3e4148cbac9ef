SELECT "check", violations, violations = 0 AS passed FROM (
  SELECT 'unique_key:stop_event_fact' AS "check", count(*) AS violations
  FROM (SELECT trip_id, stop_sequence FROM stop_event_fact GROUP BY trip_id, stop_sequence HAVING count(*) > 1)
  UNION ALL
  SELECT 'unique_key:latest_stop_updates', count(*)
  FROM (SELECT 1 FROM latest_stop_updates GROUP BY start_date, trip_id, stop_sequence, stop_id HAVING count(*) > 1))
