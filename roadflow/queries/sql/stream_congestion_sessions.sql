WITH marked AS (
    SELECT road_id, event_ts, occupancy_rate,
           if(event_ts <= lag(event_ts) OVER (PARTITION BY road_id ORDER BY event_ts) + INTERVAL 15 MINUTE, 0, 1)
               AS starts
    FROM live WHERE road_id IS NOT NULL AND occupancy_rate > 20
)
SELECT road_id, min(event_ts) AS started_at, max(event_ts) AS ended_at, count(*) AS n_readings,
       max(occupancy_rate) AS peak_occupancy
FROM (SELECT *, sum(starts) OVER (PARTITION BY road_id ORDER BY event_ts) AS jam FROM marked)
GROUP BY road_id, jam
