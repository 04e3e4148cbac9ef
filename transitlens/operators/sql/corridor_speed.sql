WITH kept AS (
  SELECT * FROM corridor_tagging
  WHERE corridor_name <> 'Other CBD / Non-CBD' AND scheduled_travel_time_seconds > 0 AND scheduled_speed_kmh <= 80
    AND departure_time_bucket IS NOT NULL),
g AS (
  SELECT corridor_name, departure_time_bucket AS time_bucket, count(DISTINCT trip_id) AS unique_trips,
         count(*) AS analyzed_segments, sum(CAST(CAST(segment_distance_km AS DECIMAL(38,9)) * 1000000000 AS HUGEINT)) AS km9,
         sum(scheduled_travel_time_seconds) AS secs
  FROM kept GROUP BY corridor_name, departure_time_bucket)
SELECT corridor_name, time_bucket, unique_trips, analyzed_segments,
       (CAST(sign(km9) * ((200 * abs(CAST(km9 AS HUGEINT)) + CAST(1000000000 AS HUGEINT)) // (2 * CAST(1000000000 AS HUGEINT))) AS DOUBLE) / 100) AS total_km,
       (CAST(sign(secs) * ((200 * abs(CAST(secs AS HUGEINT)) + CAST(60 AS HUGEINT)) // (2 * CAST(60 AS HUGEINT))) AS DOUBLE) / 100) AS total_minutes,
       (CAST(sign(km9 * 3600) * ((200 * abs(CAST(km9 * 3600 AS HUGEINT)) + CAST(secs * 1000000000 AS HUGEINT)) // (2 * CAST(secs * 1000000000 AS HUGEINT))) AS DOUBLE) / 100) AS corridor_avg_speed_kmh
FROM g
