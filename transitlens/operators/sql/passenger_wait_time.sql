WITH latest AS (
  SELECT * FROM rt_log_typed
  QUALIFY row_number() OVER (PARTITION BY start_date, trip_id, stop_sequence, stop_id
    ORDER BY trip_update_timestamp DESC NULLS LAST, feed_timestamp DESC NULLS LAST, fetched_at DESC NULLS LAST, arrival_time DESC NULLS LAST,
             schedule_relationship DESC NULLS LAST, route_id DESC NULLS LAST, direction_id DESC NULLS LAST) = 1),
visit AS (
  SELECT DISTINCT l.start_date, l.route_id, l.direction_id, l.stop_id, l.trip_id, l.stop_sequence, epoch_us(l.arrival_time) AS actual,
         e.scheduled_arrival_seconds AS planned
  FROM latest l JOIN stop_event_fact e ON e.trip_id = l.trip_id AND e.stop_sequence = l.stop_sequence AND e.stop_id = l.stop_id
  WHERE l.start_date IS NOT NULL AND l.arrival_time IS NOT NULL AND e.scheduled_arrival_seconds IS NOT NULL
    AND l.schedule_relationship IS DISTINCT FROM 'CANCELED'),
gap AS (
  SELECT route_id, (actual - lag(actual) OVER (PARTITION BY start_date, route_id, direction_id, stop_id ORDER BY actual)) / 60000000.0 AS a,
         (planned - lag(planned) OVER (PARTITION BY start_date, route_id, direction_id, stop_id ORDER BY planned)) / 60.0 AS p
  FROM visit)
SELECT route_id, count(a) AS gaps, sum(p * p) / (2 * sum(p)) AS scheduled_wait_minutes, sum(a * a) / (2 * sum(a)) AS actual_wait_minutes
FROM gap GROUP BY route_id HAVING sum(p) > 0 AND sum(a) > 0
