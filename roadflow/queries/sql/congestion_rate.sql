SELECT zone, events / nullif(measured, 0) AS congestion_rate,
       events / nullif(sum(events) OVER (), 0) AS congestion_share
FROM (SELECT zone, count(*) FILTER (occupancy_rate > 20) AS events, count(occupancy_rate) AS measured
      FROM archive GROUP BY zone)
