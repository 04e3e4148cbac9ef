SELECT stop_sequence, stop_name, CAST(stop_sequence AS VARCHAR) || '. ' || stop_name AS stop_label,
       total_trips_analyzed, avg_delay_mins, delay_added_mins, coalesce(delay_added_mins > 0, false) AS delay_increases
FROM delay_propagation WHERE route_short_name = 'T100'
