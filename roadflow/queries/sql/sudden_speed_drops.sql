SELECT sensor_id, event_ts, speed, avg(speed) OVER recent AS recent_speed, count(*) OVER recent AS n_recent
FROM (SELECT sensor_id, event_ts, min(average_speed) AS speed
      FROM timed WHERE sensor_id IS NOT NULL AND average_speed >= 0 GROUP BY ALL)
WINDOW recent AS (PARTITION BY sensor_id ORDER BY event_ts
                  RANGE BETWEEN INTERVAL 30 MINUTE PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
QUALIFY n_recent >= 2 AND round(2 * speed, 6) < round(recent_speed, 6)
