SELECT row_number() OVER (ORDER BY avg_length_km DESC, route_id ASC NULLS FIRST, route_short_name ASC NULLS FIRST, route_long_name ASC NULLS FIRST) AS rank,
       route_id, route_short_name || ' / ' || transport_type AS label, avg_length_km
FROM route_search_all
ORDER BY avg_length_km DESC, route_id ASC NULLS FIRST, route_short_name ASC NULLS FIRST, route_long_name ASC NULLS FIRST LIMIT 15
