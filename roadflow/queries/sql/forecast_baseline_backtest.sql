WITH levels AS (
    SELECT zone, hour_start, avg(vehicle_count) AS level
    FROM timed WHERE zone IS NOT NULL AND vehicle_count BETWEEN 0 AND 100 GROUP BY ALL
)
SELECT a.zone, baseline, count(*) AS n_hours, avg(abs(a.level - b.level)) AS mae,
       sqrt(avg(pow(a.level - b.level, 2))) AS rmse
FROM levels a, (VALUES ('last_hour', 1), ('last_day', 24), ('last_week', 168)) naive (baseline, back), levels b
WHERE a.zone = b.zone AND b.hour_start = a.hour_start - to_hours(back)
GROUP BY ALL
