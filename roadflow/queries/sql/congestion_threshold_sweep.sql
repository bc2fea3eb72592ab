SELECT zone, level::DOUBLE AS threshold, count(*) FILTER (occupancy_rate > level) AS congestion_events,
       congestion_events / nullif(count(occupancy_rate), 0) AS congestion_rate
FROM archive, range(10, 100, 10) levels (level)
GROUP BY zone, level
