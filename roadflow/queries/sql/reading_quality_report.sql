SELECT sensor_id, count(*) AS n_rows,
       count(*) - count(DISTINCT (road_id, road_type, zone, vehicle_count, average_speed, occupancy_rate, event_time))
           AS n_repeats,
       count(*) FILTER (bad_time) AS n_bad_time, count(*) FILTER (no_place) AS n_no_place,
       count(*) FILTER (no_measure) AS n_no_measure, count(*) FILTER (out_of_range) AS n_out_of_range,
       avg(if(bad_time OR no_place OR no_measure OR out_of_range, 0, 1)) AS clean_share
FROM (SELECT *, event_ts IS NULL AS bad_time,
             '' IN (coalesce(road_id, ''), coalesce(road_type, ''), coalesce(zone, '')) AS no_place,
             vehicle_count IS NULL OR average_speed IS NULL OR occupancy_rate IS NULL AS no_measure,
             least(vehicle_count, average_speed, occupancy_rate) < 0
                 OR occupancy_rate > 100 OR average_speed > 200 AS out_of_range
      FROM archive)
GROUP BY sensor_id
