SELECT (SELECT count(DISTINCT corridor_name) FROM corridor_select) AS corridor_count,
       (SELECT corridor_name FROM corridor_select WHERE corridor_avg_speed_kmh IS NOT NULL ORDER BY corridor_avg_speed_kmh, corridor_name, bucket_order LIMIT 1) AS slowest_corridor,
       (SELECT time_bucket FROM corridor_select WHERE corridor_avg_speed_kmh IS NOT NULL ORDER BY corridor_avg_speed_kmh, corridor_name, bucket_order LIMIT 1) AS slowest_bucket,
       (SELECT corridor_avg_speed_kmh FROM corridor_select WHERE corridor_avg_speed_kmh IS NOT NULL ORDER BY corridor_avg_speed_kmh, corridor_name, bucket_order LIMIT 1) AS slowest_kmh
