SELECT g.lga_name, g.stop_count, g.route_count, g.scheduled_stop_visits
FROM (SELECT lga_name, count(DISTINCT stop_id) AS stop_count, count(DISTINCT route_id) AS route_count,
             count(*) AS scheduled_stop_visits
      FROM stop_event_fact GROUP BY lga_name) g
JOIN zone_dim z ON g.lga_name = z.lga_name
