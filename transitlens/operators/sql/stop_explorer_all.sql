SELECT m.stop_id, m.stop_name, m.stop_lat, m.stop_lon, m.total_departures,
       coalesce(m.route_type, -1) AS route_type, coalesce(d.lga_name, 'Other') AS lga_name,
       CASE coalesce(m.route_type, -1) WHEN 0 THEN 'Tram' WHEN 2 THEN 'Rail' WHEN 3 THEN 'Bus' WHEN 4 THEN 'Ferry'
            WHEN 701 THEN 'Regional Bus' WHEN 712 THEN 'Express Bus' ELSE 'Unknown' END AS transport_type
FROM stop_visit_map m LEFT JOIN stop_dim d ON m.stop_id = d.stop_id
WHERE m.stop_lat IS NOT NULL AND m.stop_lon IS NOT NULL
