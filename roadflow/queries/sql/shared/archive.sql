-- Archived readings with finite measures and their UTC instant, null if event_time is not valid.
SELECT * REPLACE (CASE WHEN isfinite(average_speed) THEN average_speed END AS average_speed,
                  CASE WHEN isfinite(occupancy_rate) THEN occupancy_rate END AS occupancy_rate)
FROM with_instants
