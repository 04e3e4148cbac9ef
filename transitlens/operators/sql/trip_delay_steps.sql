WITH have AS (SELECT * FROM rt_delay_fact WHERE actual_arrival_time IS NOT NULL AND delay_minutes IS NOT NULL),
kept AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY start_date, trip_id, stop_sequence
      ORDER BY trip_update_timestamp DESC NULLS LAST, feed_timestamp DESC NULLS LAST, delay_minutes DESC NULLS LAST,
               route_short_name DESC NULLS LAST, stop_name DESC NULLS LAST, stop_id DESC NULLS LAST, actual_arrival_time DESC NULLS LAST) AS rn
    FROM have) WHERE rn = 1)
SELECT start_date, trip_id, route_short_name, stop_sequence, stop_name, delay_minutes,
       CAST(coalesce(delay_minutes - lag(delay_minutes) OVER (PARTITION BY start_date, trip_id ORDER BY stop_sequence ASC NULLS FIRST), 0) AS BIGINT) AS delay_added_minutes,
       trip_update_timestamp
FROM kept
