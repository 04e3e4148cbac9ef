SELECT route_short_name, count(*) AS reported_arrivals,
       count(*) FILTER (WHERE delay_minutes BETWEEN -1 AND 5) AS on_time,
       count(*) FILTER (WHERE delay_minutes < -1) AS early,
       count(*) FILTER (WHERE delay_minutes > 5) AS late,
       (CAST(sign(count(*) FILTER (WHERE delay_minutes BETWEEN -1 AND 5)) * ((200 * CAST(100 * count(*) FILTER (WHERE delay_minutes BETWEEN -1 AND 5) AS HUGEINT) + count(*)) // (2 * CAST(count(*) AS HUGEINT))) AS DOUBLE) / 100) AS on_time_pct
FROM rt_delay_fact
WHERE actual_arrival_time IS NOT NULL AND delay_minutes IS NOT NULL
GROUP BY route_short_name
