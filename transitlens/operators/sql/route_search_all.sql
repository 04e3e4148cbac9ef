SELECT route_id, route_short_name, route_long_name, CASE route_type WHEN 0 THEN 'Tram' WHEN 2 THEN 'Rail' WHEN 3 THEN 'Bus' WHEN 4 THEN 'Ferry'
            WHEN 701 THEN 'Regional Bus' WHEN 712 THEN 'Express Bus' ELSE 'Unknown' END AS transport_type,
       avg_length_km, min_length_km, max_length_km, shape_count
FROM route_lengths
