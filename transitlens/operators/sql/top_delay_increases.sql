SELECT row_number() OVER (ORDER BY delay_added_mins DESC, stop_sequence ASC NULLS FIRST, stop_name ASC NULLS FIRST, avg_delay_mins DESC) AS rank,
       stop_sequence, stop_name, delay_added_mins, avg_delay_mins
FROM delay_propagation WHERE route_short_name = 'T100' AND delay_added_mins > 0
ORDER BY delay_added_mins DESC, stop_sequence ASC NULLS FIRST, stop_name ASC NULLS FIRST, avg_delay_mins DESC LIMIT 10
