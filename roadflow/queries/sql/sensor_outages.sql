SELECT sensor_id, min(event_ts) AS first_seen, max(event_ts) AS last_seen,
       list_sort(list(gap))[(count(gap) + 1) // 2] AS usual_gap, max(gap) AS longest_gap,
       count(*) FILTER (gap > 1800) AS n_outages, sum(if(gap > 1800, 0, gap)) / sum(gap) AS availability
FROM (SELECT *, (epoch_us(event_ts) - epoch_us(lag(event_ts) OVER (PARTITION BY sensor_id ORDER BY event_ts)))
                    / 1e6 AS gap
      FROM (SELECT DISTINCT sensor_id, event_ts FROM timed WHERE sensor_id IS NOT NULL))
GROUP BY sensor_id
