SELECT message_id, sensor_id, m.road_id, m.road_type, event_ts, average_speed, usual_speed
FROM live m
JOIN (SELECT road_id, road_type, hour_of_day, avg(average_speed) AS usual_speed FROM timed GROUP BY ALL) usual
    ON m.road_id = usual.road_id AND m.road_type = usual.road_type AND hour(event_ts) = hour_of_day
WHERE average_speed >= 0 AND round(2 * average_speed, 6) < round(usual_speed, 6)
