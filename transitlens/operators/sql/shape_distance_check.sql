WITH points AS (
  SELECT DISTINCT shape_id, CAST(shape_pt_sequence AS BIGINT) AS n, shape_pt_lat AS lat, shape_pt_lon AS lon
  FROM stage_shapes WHERE regexp_full_match(shape_pt_sequence, '-?[0-9]+') AND shape_pt_lat IS NOT NULL AND shape_pt_lon IS NOT NULL),
steps AS (
  SELECT shape_id, radians(lat) AS a, radians(lon) AS x, lag(radians(lat)) OVER w AS b, lag(radians(lon)) OVER w AS y
  FROM points WINDOW w AS (PARTITION BY shape_id ORDER BY n, lat, lon)),
computed AS (
  SELECT shape_id, 6371 * sum(2 * asin(sqrt(pow(sin((a - b) / 2), 2) + cos(a) * cos(b) * pow(sin((x - y) / 2), 2)))) AS km FROM steps GROUP BY shape_id),
stated AS (
  SELECT shape_id, max(shape_dist_traveled) FILTER (regexp_full_match(shape_pt_sequence, '-?[0-9]+')
           AND shape_pt_lat IS NOT NULL AND shape_pt_lon IS NOT NULL) AS km
  FROM stage_shapes WHERE shape_id IS NOT NULL GROUP BY shape_id)
SELECT s.shape_id, s.km AS stated_km, c.km AS computed_km, c.km / nullif(s.km, 0) AS computed_to_stated
FROM stated s LEFT JOIN computed c USING (shape_id)
