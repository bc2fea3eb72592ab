WITH slots AS (
    SELECT road_id, time_bucket(INTERVAL 15 MINUTE, event_ts) AS slot_start,
           count(*) AS n_readings, avg(average_speed) AS avg_speed
    FROM timed WHERE road_id IS NOT NULL AND average_speed IS NOT NULL GROUP BY ALL
), gaps AS (
    SELECT *, date_diff('minute', slot_start, lead(slot_start) OVER road) // 15 AS apart,
           lead(avg_speed) OVER road AS next_speed
    FROM slots WINDOW road AS (PARTITION BY road_id ORDER BY slot_start)
)
SELECT *, false AS is_filled FROM slots
UNION ALL
SELECT road_id, slot_start + to_minutes(15 * k), 0, (avg_speed * (apart - k) + next_speed * k) / apart, true
FROM gaps, range(1, 9) steps (k)
WHERE k < apart AND apart <= 9
