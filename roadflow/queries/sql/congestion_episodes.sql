WITH points AS (
    SELECT sensor_id, event_ts, max(occupancy_rate) AS occupancy
    FROM timed WHERE sensor_id IS NOT NULL AND occupancy_rate IS NOT NULL GROUP BY ALL
), marked AS (
    SELECT *, if(lag(occupancy) OVER w > 20 AND event_ts <= lag(event_ts) OVER w + INTERVAL 15 MINUTE, 0, 1)
                  AS starts
    FROM points WINDOW w AS (PARTITION BY sensor_id ORDER BY event_ts)
)
SELECT sensor_id, min(event_ts) AS started_at, max(event_ts) AS ended_at, count(*) AS n_points,
       max(occupancy) AS peak_occupancy
FROM (SELECT *, sum(starts) OVER (PARTITION BY sensor_id ORDER BY event_ts) AS episode
      FROM marked WHERE occupancy > 20)
GROUP BY sensor_id, episode
