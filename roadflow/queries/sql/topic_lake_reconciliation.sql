SELECT CAST(event_time[:10] AS DATE) AS event_date, sensor_id,
       sum(t)::BIGINT AS n_topic, sum(l)::BIGINT AS n_lake, sum(greatest(t - l, 0))::BIGINT AS n_missing,
       sum(if(t > 0, greatest(l - t, 0), 0))::BIGINT AS n_surplus, sum(if(t = 0, l, 0))::BIGINT AS n_lake_only
FROM (SELECT sensor_id, event_time, count(message_id) AS t, count(file_name) AS l
      FROM payloads WHERE event_ts IS NOT NULL GROUP BY ALL)
GROUP BY ALL
