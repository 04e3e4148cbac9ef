SELECT * FROM stop_explorer_all WHERE route_type = 3
