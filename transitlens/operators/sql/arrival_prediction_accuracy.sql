WITH report AS (
  SELECT DISTINCT start_date, trip_id, stop_sequence, stop_id, route_id, trip_update_timestamp AS told, arrival_time AS due FROM rt_log_typed
  WHERE start_date IS NOT NULL AND trip_id IS NOT NULL AND stop_sequence IS NOT NULL AND stop_id IS NOT NULL
    AND trip_update_timestamp IS NOT NULL AND arrival_time IS NOT NULL),
final AS (
  SELECT start_date, trip_id, stop_sequence, stop_id, told AS last_told, due AS arrival FROM report
  QUALIFY row_number() OVER (PARTITION BY start_date, trip_id, stop_sequence, stop_id ORDER BY told DESC, due DESC) = 1),
prediction AS (
  SELECT route_id, epoch_us(arrival) - epoch_us(told) AS ahead, epoch_us(due) - epoch_us(arrival) AS error
  FROM report JOIN final USING (start_date, trip_id, stop_sequence, stop_id)
  WHERE arrival - last_told <= INTERVAL 5 MINUTE AND told < last_told AND told <= arrival)
SELECT route_id, ahead // 300000000 * 5 AS minutes_ahead, count(*) AS predictions,
       CAST(sign(sum(error)) * ((200 * abs(sum(error)) + count(*) * 1000000) // (2000000 * count(*))) AS DOUBLE) / 100 AS avg_error_seconds,
       CAST((200 * sum(abs(error)) + count(*) * 1000000) // (2000000 * count(*)) AS DOUBLE) / 100 AS avg_abs_error_seconds
FROM prediction GROUP BY route_id, minutes_ahead
