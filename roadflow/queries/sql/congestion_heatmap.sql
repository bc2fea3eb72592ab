SELECT zone, hour_of_day, count(*) FILTER (occupancy_rate > 20) AS congestion_events,
       avg(occupancy_rate) AS avg_occupancy_rate
FROM timed
GROUP BY ALL
