SELECT row_number() OVER (ORDER BY total_departures DESC, stop_name ASC NULLS FIRST, stop_id ASC NULLS FIRST, lga_name ASC NULLS FIRST) AS rank,
       stop_id, stop_name, lga_name, total_departures
FROM stop_explorer
ORDER BY total_departures DESC, stop_name ASC NULLS FIRST, stop_id ASC NULLS FIRST, lga_name ASC NULLS FIRST LIMIT 10
