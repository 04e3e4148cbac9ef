SELECT corridor_name, time_bucket,
       CAST(CASE time_bucket WHEN 'AM Peak (7-9h)' THEN 1 WHEN 'Mid Day (10-15h)' THEN 2 WHEN 'PM Peak (16-18h)' THEN 3 WHEN 'Off Peak' THEN 4 END AS BIGINT) AS bucket_order,
       unique_trips, analyzed_segments, total_km, total_minutes, corridor_avg_speed_kmh
FROM corridor_speed
WHERE corridor_name IN ('King William St', 'Grenfell St', 'North Tce', 'Currie St', 'Victoria Sq')
