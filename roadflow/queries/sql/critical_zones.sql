SELECT zone, count(*) AS congested_hours, count(DISTINCT event_day) AS congested_days,
       dense_rank() OVER (ORDER BY congested_hours DESC)::INT AS zone_rank
FROM (SELECT zone, event_day FROM timed
      GROUP BY zone, event_day, hour_start HAVING round(avg(occupancy_rate), 6) > 20)
GROUP BY zone
