WITH points AS (
    SELECT DISTINCT sensor_id, event_ts, vehicle_count, average_speed, occupancy_rate
    FROM timed
    WHERE sensor_id IS NOT NULL AND vehicle_count + average_speed + occupancy_rate IS NOT NULL
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY sensor_id
                                 ORDER BY event_ts, vehicle_count, average_speed, occupancy_rate)
              - row_number() OVER (PARTITION BY sensor_id, vehicle_count, average_speed, occupancy_rate
                                   ORDER BY event_ts) AS island
    FROM points
)
SELECT sensor_id, min(event_ts) AS started_at, max(event_ts) AS ended_at, count(*) AS n_points,
       vehicle_count, average_speed, occupancy_rate
FROM islands
GROUP BY sensor_id, island, vehicle_count, average_speed, occupancy_rate
HAVING count(*) >= 6
