WITH pairs AS (SELECT DISTINCT route_id, shape_id FROM trip_dim WHERE shape_id IS NOT NULL),
j AS (SELECT r.route_id, r.route_short_name, r.route_long_name, r.route_type, s.max_shape_dist_traveled AS km
      FROM pairs p JOIN shape_dim s ON p.shape_id = s.shape_id AND s.max_shape_dist_traveled > 0
      JOIN route_dim r ON p.route_id = r.route_id)
SELECT route_id, route_short_name, route_long_name, route_type,
       (CAST(sign(sum(CAST(CAST(km AS DECIMAL(38,9)) * 1000000000 AS HUGEINT))) * ((200 * abs(CAST(sum(CAST(CAST(km AS DECIMAL(38,9)) * 1000000000 AS HUGEINT)) AS HUGEINT)) + CAST(count(*) * 1000000000 AS HUGEINT)) // (2 * CAST(count(*) * 1000000000 AS HUGEINT))) AS DOUBLE) / 100) AS avg_length_km,
       (CAST(sign(min(CAST(CAST(km AS DECIMAL(38,9)) * 1000000000 AS HUGEINT))) * ((200 * abs(CAST(min(CAST(CAST(km AS DECIMAL(38,9)) * 1000000000 AS HUGEINT)) AS HUGEINT)) + CAST(1000000000 AS HUGEINT)) // (2 * CAST(1000000000 AS HUGEINT))) AS DOUBLE) / 100) AS min_length_km,
       (CAST(sign(max(CAST(CAST(km AS DECIMAL(38,9)) * 1000000000 AS HUGEINT))) * ((200 * abs(CAST(max(CAST(CAST(km AS DECIMAL(38,9)) * 1000000000 AS HUGEINT)) AS HUGEINT)) + CAST(1000000000 AS HUGEINT)) // (2 * CAST(1000000000 AS HUGEINT))) AS DOUBLE) / 100) AS max_length_km,
       count(*) AS shape_count
FROM j GROUP BY route_id, route_short_name, route_long_name, route_type
