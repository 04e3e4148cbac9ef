WITH v AS (
  SELECT DISTINCT 'zone' AS filter, lga_name AS value FROM stop_explorer_all
  UNION SELECT DISTINCT 'mode', transport_type FROM route_search_all
  UNION SELECT DISTINCT 'corridor', corridor_name FROM corridor_speed
  UNION SELECT DISTINCT 'route', route_short_name FROM delay_propagation)
SELECT filter, value, row_number() OVER (PARTITION BY filter ORDER BY value COLLATE "binary") AS position
FROM v WHERE value IS NOT NULL
