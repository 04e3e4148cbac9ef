WITH expected(member, names) AS (VALUES
  ('routes.txt', ['route_id','agency_id','route_short_name','route_long_name','route_desc','route_type','route_url','route_color','route_text_color','RouteGroup']),
  ('stops.txt', ['stop_id','stop_code','stop_name','stop_desc','stop_lat','stop_lon','zone_id','stop_url','location_type','parent_station','stop_timezone','wheelchair_boarding']),
  ('trips.txt', ['route_id','service_id','trip_id','trip_headsign','trip_short_name','direction_id','block_id','shape_id','wheelchair_accessible']),
  ('stop_times.txt', ['trip_id','arrival_time','departure_time','stop_id','stop_sequence','stop_headsign','pickup_type','drop_off_type','shape_dist_traveled','timepoint','pickup_booking_rule_id','drop_off_booking_rule_id']),
  ('calendar.txt', ['service_id','monday','tuesday','wednesday','thursday','friday','saturday','sunday','start_date','end_date']),
  ('shapes.txt', ['shape_id','shape_pt_lat','shape_pt_lon','shape_pt_sequence','shape_dist_traveled'])),
archives AS (SELECT DISTINCT archive_path FROM feed_header_lines),
got AS (SELECT archive_path, member,
               string_split(regexp_replace(regexp_replace(header_line, '^\x{FEFF}', ''), '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), ',') AS names
        FROM feed_header_lines)
SELECT a.archive_path, e.member, g.names IS NOT NULL AS present, coalesce(g.names = e.names, false) AS passed
FROM archives a CROSS JOIN expected e
LEFT JOIN got g ON g.archive_path = a.archive_path AND g.member = e.member
