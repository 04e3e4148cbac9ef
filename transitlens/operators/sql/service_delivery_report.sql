WITH planned AS (
  SELECT DISTINCT service_date, route_id, trip_id FROM stage_trips JOIN service_calendar USING (service_id)),
log AS (
  SELECT *, coalesce(epoch_us(trip_update_timestamp), -1) AS moment FROM rt_log_typed
  WHERE trip_id IS NOT NULL AND start_date BETWEEN DATE '2026-09-28' AND DATE '2026-10-11'),
newest AS (SELECT start_date, trip_id, max(moment) AS moment FROM log GROUP BY start_date, trip_id),
cancelled AS (
  SELECT DISTINCT start_date, trip_id FROM log SEMI JOIN newest USING (start_date, trip_id, moment) WHERE schedule_relationship = 'CANCELED'),
counted AS (
  SELECT p.service_date, p.route_id, 1 AS planned, CAST(n.trip_id IS NOT NULL AS INT) AS reported,
         CAST(c.trip_id IS NOT NULL AS INT) AS cancelled, 0 AS extra
  FROM planned p LEFT JOIN newest n ON n.start_date = p.service_date AND n.trip_id = p.trip_id
  LEFT JOIN cancelled c ON c.start_date = p.service_date AND c.trip_id = p.trip_id
  UNION ALL
  SELECT start_date, route_id, 0, 0, 0, 1 FROM (SELECT DISTINCT start_date, route_id, trip_id FROM log) l
  WHERE NOT EXISTS (SELECT 1 FROM planned p WHERE p.service_date = l.start_date AND p.trip_id = l.trip_id))
SELECT service_date, route_id, sum(planned) AS planned_trips, sum(reported) AS reported_trips, sum(cancelled) AS cancelled_trips,
       sum(planned) - sum(reported) AS silent_trips, sum(extra) AS extra_trips
FROM counted GROUP BY service_date, route_id
