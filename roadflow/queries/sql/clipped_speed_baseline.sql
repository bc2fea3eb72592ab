WITH RECURSIVE passes AS (
    SELECT road_id, road_type, count(*) AS n_readings, list(average_speed) AS speeds, 0 AS n_rounds
    FROM archive WHERE average_speed IS NOT NULL GROUP BY road_id, road_type
    UNION ALL
    SELECT road_id, road_type, n_readings, list_filter(speeds, lambda s: abs(s - mean) <= reach) AS kept, n_rounds + 1
    FROM (SELECT *, list_avg(speeds) AS mean, 3 * list_stddev_pop(speeds) + 1e-9 AS reach FROM passes)
    WHERE n_rounds < 10 AND len(kept) < len(speeds)
)
SELECT road_id, road_type, n_readings, len(speeds) AS n_kept, n_rounds, list_avg(speeds) AS baseline_speed
FROM passes
QUALIFY n_rounds = max(n_rounds) OVER (PARTITION BY road_id, road_type)
