SELECT * FROM route_search_all
WHERE contains(lower(coalesce(route_short_name, '')), 'city') OR contains(lower(coalesce(route_long_name, '')), 'city')
