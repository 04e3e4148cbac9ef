WITH departures AS (
  SELECT DISTINCT c.service_date, s.stop_id, s.departure_hour, s.scheduled_departure_seconds AS sec
  FROM service_times s JOIN stage_trips t USING (trip_id) JOIN service_calendar c USING (service_id)
  WHERE s.scheduled_departure_seconds IS NOT NULL AND c.service_date >= DATE '2026-10-05')
SELECT service_date, stop_id, departure_hour, max(following - sec) AS longest_gap_seconds
FROM (SELECT *, min(sec) OVER (PARTITION BY service_date, stop_id ORDER BY sec RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS following
      FROM departures)
GROUP BY service_date, stop_id, departure_hour
