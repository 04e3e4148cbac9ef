SELECT corridor_name,
       coalesce(max(CASE WHEN time_bucket = 'AM Peak (7-9h)' THEN corridor_avg_speed_kmh END), NULL) AS am_peak_kmh,
       coalesce(max(CASE WHEN time_bucket = 'Mid Day (10-15h)' THEN corridor_avg_speed_kmh END), NULL) AS mid_day_kmh,
       coalesce(max(CASE WHEN time_bucket = 'PM Peak (16-18h)' THEN corridor_avg_speed_kmh END), NULL) AS pm_peak_kmh,
       coalesce(max(CASE WHEN time_bucket = 'Off Peak' THEN corridor_avg_speed_kmh END), NULL) AS off_peak_kmh,
       CAST(coalesce(max(CASE WHEN time_bucket = 'AM Peak (7-9h)' THEN unique_trips END), 0) AS BIGINT) AS am_peak_trips,
       CAST(coalesce(max(CASE WHEN time_bucket = 'Mid Day (10-15h)' THEN unique_trips END), 0) AS BIGINT) AS mid_day_trips,
       CAST(coalesce(max(CASE WHEN time_bucket = 'PM Peak (16-18h)' THEN unique_trips END), 0) AS BIGINT) AS pm_peak_trips,
       CAST(coalesce(max(CASE WHEN time_bucket = 'Off Peak' THEN unique_trips END), 0) AS BIGINT) AS off_peak_trips
FROM corridor_select GROUP BY corridor_name
