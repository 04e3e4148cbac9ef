SELECT row_number() OVER (ORDER BY scheduled_stop_visits DESC, lga_name ASC NULLS FIRST, stop_count DESC, route_count DESC) AS rank,
       lga_name, stop_count, route_count, scheduled_stop_visits
FROM zone_service
ORDER BY scheduled_stop_visits DESC, lga_name ASC NULLS FIRST, stop_count DESC, route_count DESC LIMIT 15
