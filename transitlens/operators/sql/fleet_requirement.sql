WITH span AS (
  SELECT trip_id, min(scheduled_departure_seconds) AS s, max(scheduled_arrival_seconds) AS e FROM service_times GROUP BY trip_id HAVING s < e),
run AS (
  SELECT DISTINCT c.service_date, t.route_type_name, t.trip_id, s, e
  FROM trip_dim t JOIN span USING (trip_id) JOIN service_calendar c USING (service_id) WHERE c.service_date >= DATE '2026-10-05'),
busy AS (
  SELECT a.service_date, a.route_type_name, a.s AS second, count(DISTINCT b.trip_id) AS n
  FROM (SELECT DISTINCT service_date, route_type_name, s FROM run) a
  JOIN run b ON b.service_date = a.service_date AND b.route_type_name IS NOT DISTINCT FROM a.route_type_name AND b.s <= a.s AND a.s < b.e
  GROUP BY ALL)
SELECT b.service_date, b.route_type_name, any_value(r.trips) AS trips, max(b.n) AS peak_vehicles, arg_min(b.second, (-b.n, b.second)) AS peak_seconds
FROM busy b JOIN (SELECT service_date, route_type_name, count(*) AS trips FROM run GROUP BY ALL) r
  ON r.service_date = b.service_date AND r.route_type_name IS NOT DISTINCT FROM b.route_type_name
GROUP BY b.service_date, b.route_type_name
