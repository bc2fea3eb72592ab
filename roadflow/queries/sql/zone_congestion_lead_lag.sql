WITH hours AS (
    SELECT zone, hour_start,
           avg(occupancy_rate) - avg(avg(occupancy_rate)) OVER (PARTITION BY zone, hour_of_day) AS excess
    FROM timed
    WHERE zone IS NOT NULL AND occupancy_rate IS NOT NULL
    GROUP BY zone, hour_start, hour_of_day
)
SELECT a.zone AS leading_zone, b.zone AS following_zone, lag_hours::INT AS lag_hours, count(*) AS n_hours,
       CASE WHEN least(var_pop(a.excess), var_pop(b.excess)) >= 1e-12 THEN corr(a.excess, b.excess) END
           AS correlation
FROM hours a, range(4) lags (lag_hours), hours b
WHERE a.zone <> b.zone AND b.hour_start = a.hour_start + to_hours(lag_hours)
GROUP BY ALL
HAVING count(*) >= 24
