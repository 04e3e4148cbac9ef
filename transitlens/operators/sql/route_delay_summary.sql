SELECT route_short_name, max(total_trips_analyzed) AS max_trips_analyzed,
       arg_min_null(stop_name, (-avg_delay_mins, stop_sequence, stop_name IS NULL, stop_name)) FILTER (WHERE avg_delay_mins IS NOT NULL) AS worst_stop,
       arg_min_null(avg_delay_mins, (-avg_delay_mins, stop_sequence, stop_name IS NULL, stop_name)) FILTER (WHERE avg_delay_mins IS NOT NULL) AS worst_delay_mins,
       arg_min_null(stop_name, (-delay_added_mins, stop_sequence, stop_name IS NULL, stop_name)) FILTER (WHERE delay_added_mins IS NOT NULL) AS top_increase_stop,
       arg_min_null(delay_added_mins, (-delay_added_mins, stop_sequence, stop_name IS NULL, stop_name)) FILTER (WHERE delay_added_mins IS NOT NULL) AS top_increase_mins
FROM delay_propagation WHERE route_short_name IS NOT NULL GROUP BY route_short_name
