WITH due AS (
  SELECT DISTINCT start_date, trip_id, stop_sequence, stop_name, delay_minutes, trip_update_timestamp, route_short_name,
         hour(scheduled_arrival_datetime) AS scheduled_hour
  FROM rt_delay_fact WHERE actual_arrival_time IS NOT NULL)
SELECT s.route_short_name, d.scheduled_hour, count(DISTINCT (s.start_date, s.trip_id)) AS trips_seen,
       CAST(sign(sum(s.delay_minutes)) * ((200 * abs(CAST(sum(s.delay_minutes) AS HUGEINT)) + count(*)) // (2 * count(*))) AS DOUBLE) / 100 AS avg_delay_mins
FROM trip_delay_steps s JOIN due d
  ON d.start_date = s.start_date AND d.trip_id = s.trip_id AND d.stop_sequence = s.stop_sequence AND d.delay_minutes = s.delay_minutes
 AND d.stop_name IS NOT DISTINCT FROM s.stop_name AND d.route_short_name IS NOT DISTINCT FROM s.route_short_name
 AND d.trip_update_timestamp IS NOT DISTINCT FROM s.trip_update_timestamp
GROUP BY s.route_short_name, d.scheduled_hour
