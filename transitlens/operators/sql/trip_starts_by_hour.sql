WITH marked AS (
  SELECT departure_hour, stop_sequence,
         row_number() OVER (PARTITION BY trip_id ORDER BY stop_sequence ASC NULLS LAST, departure_hour ASC NULLS FIRST) AS rn
  FROM stop_event_fact)
SELECT departure_hour, CAST(sum(CASE WHEN rn = 1 AND stop_sequence IS NOT NULL THEN 1 ELSE 0 END) AS BIGINT) AS trip_starts
FROM marked WHERE departure_hour BETWEEN 0 AND 23 GROUP BY departure_hour
