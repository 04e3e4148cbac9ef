SELECT "check", count(id) AS violations, count(DISTINCT id) AS missing_ids, count(id) = 0 AS passed
FROM (VALUES ('reference:trips.route_id'), ('reference:trips.service_id'), ('reference:trips.shape_id'),
             ('reference:stop_times.trip_id'), ('reference:stop_times.stop_id'), ('reference:trips.trip_id')) AS c("check")
LEFT JOIN (
  SELECT 'reference:trips.route_id' AS "check", route_id AS id FROM stage_trips t WHERE NOT EXISTS (SELECT 1 FROM stage_routes r WHERE r.route_id = t.route_id)
  UNION ALL SELECT 'reference:trips.service_id', service_id FROM stage_trips t WHERE NOT EXISTS (SELECT 1 FROM stage_calendar r WHERE r.service_id = t.service_id)
  UNION ALL SELECT 'reference:trips.shape_id', shape_id FROM stage_trips t WHERE NOT EXISTS (SELECT 1 FROM stage_shapes r WHERE r.shape_id = t.shape_id)
  UNION ALL SELECT 'reference:stop_times.trip_id', trip_id FROM stage_stop_times t WHERE NOT EXISTS (SELECT 1 FROM stage_trips r WHERE r.trip_id = t.trip_id)
  UNION ALL SELECT 'reference:stop_times.stop_id', stop_id FROM stage_stop_times t WHERE NOT EXISTS (SELECT 1 FROM stage_stops r WHERE r.stop_id = t.stop_id)
  UNION ALL SELECT 'reference:trips.trip_id', trip_id FROM stage_trips t WHERE NOT EXISTS (SELECT 1 FROM stage_stop_times r WHERE r.trip_id = t.trip_id)
) m USING ("check")
GROUP BY "check"
