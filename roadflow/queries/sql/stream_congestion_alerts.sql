SELECT window_start, window_start + INTERVAL 15 MINUTE AS window_end, zone, count(*) AS n_readings,
       avg(occupancy_rate) AS avg_occupancy_rate, max(occupancy_rate) AS peak_occupancy
FROM (SELECT *, time_bucket(INTERVAL 5 MINUTE, event_ts) - to_minutes(5 * back) AS window_start
      FROM live, range(3) steps (back) WHERE occupancy_rate IS NOT NULL)
GROUP BY ALL
HAVING round(avg_occupancy_rate, 6) > 20
