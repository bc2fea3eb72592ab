SELECT sensor_id, road_id, event_ts, occupancy_rate, avg(occupancy_rate) OVER cell AS usual_occupancy,
       (occupancy_rate - usual_occupancy) / stddev_samp(occupancy_rate) OVER cell AS z_score
FROM timed
WHERE road_id IS NOT NULL AND occupancy_rate IS NOT NULL
WINDOW cell AS (PARTITION BY road_id, hour_of_day)
QUALIFY min(occupancy_rate) OVER cell < max(occupancy_rate) OVER cell AND round(z_score, 6) > 3
