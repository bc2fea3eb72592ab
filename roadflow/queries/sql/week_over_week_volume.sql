WITH days AS (
    SELECT road_id, event_day, sum(vehicle_count) AS total, count(*) AS n
    FROM timed WHERE vehicle_count IS NOT NULL GROUP BY ALL
)
SELECT a.road_id, a.event_day, any_value(a.total / a.n) AS avg_vehicle_count,
       max(b.total / b.n) FILTER (b.event_day = a.event_day - 7) AS week_before,
       avg_vehicle_count / nullif(week_before, 0) AS weekly_ratio,
       sum(b.total) FILTER (b.event_day > a.event_day - 7)
           / sum(b.n) FILTER (b.event_day > a.event_day - 7) AS avg_7_days
FROM days a
JOIN days b ON a.road_id IS NOT DISTINCT FROM b.road_id AND b.event_day BETWEEN a.event_day - 7 AND a.event_day
GROUP BY a.road_id, a.event_day
