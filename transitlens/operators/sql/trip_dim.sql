SELECT t.trip_id, t.route_id, t.service_id, t.trip_headsign, t.trip_short_name,
       CASE WHEN regexp_full_match(trim(t.direction_id), '[+-]?[0-9]+') THEN CAST(trim(t.direction_id) AS BIGINT) END AS direction_id,
       t.block_id, t.shape_id, t.wheelchair_accessible,
       r.route_short_name, r.route_long_name, r.route_type, r.route_type_name, r.agency_id, s.service_pattern
FROM stage_trips t
LEFT JOIN route_dim r ON t.route_id = r.route_id
LEFT JOIN service_dim s ON t.service_id = s.service_id
