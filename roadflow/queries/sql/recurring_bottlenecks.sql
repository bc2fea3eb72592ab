WITH days AS (
    SELECT zone, road_id, event_day,
           row_number() OVER (PARTITION BY zone, event_day ORDER BY round(avg(average_speed), 6), road_id) <= 3
               AS listed
    FROM timed
    WHERE zone IS NOT NULL AND road_id IS NOT NULL AND average_speed IS NOT NULL
      AND hour_of_day IN (7, 8, 9, 17, 18, 19)
    GROUP BY zone, road_id, event_day
), islands AS (
    SELECT *, event_day - row_number() OVER (PARTITION BY zone, road_id, listed ORDER BY event_day)::INT AS island
    FROM days
)
SELECT zone, road_id, count(*) AS days_observed, count(*) FILTER (listed) AS days_listed,
       max(streak) FILTER (listed) AS longest_streak
FROM (SELECT *, count(*) OVER (PARTITION BY zone, road_id, listed, island) AS streak FROM islands)
GROUP BY ALL
HAVING days_listed > 0
