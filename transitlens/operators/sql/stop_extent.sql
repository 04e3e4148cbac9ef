SELECT count(*) AS stop_rows, min(stop_lat) AS min_lat, max(stop_lat) AS max_lat, min(stop_lon) AS min_lon, max(stop_lon) AS max_lon
FROM stop_explorer
