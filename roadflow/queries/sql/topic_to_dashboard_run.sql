WITH zones AS (SELECT avg(vehicle_count) AS vehicles, max(occupancy_rate) AS peak FROM live GROUP BY zone),
     roads AS (SELECT avg(average_speed) AS speed FROM live GROUP BY road_id, road_type)
SELECT count(*) AS n_messages, count(event_ts) AS n_landed, count(*) - count(event_ts) AS n_rejected,
       (SELECT coalesce(trunc(sum(vehicles)), 0)::BIGINT FROM zones) AS traffic_intensity_index,
       (SELECT coalesce(avg(speed), 0) FROM roads) AS global_avg_speed,
       (SELECT count(*) FROM zones) AS active_zones,
       (SELECT count(*) FROM zones WHERE peak > 20) AS n_alerts
FROM payloads
WHERE message_id IS NOT NULL
