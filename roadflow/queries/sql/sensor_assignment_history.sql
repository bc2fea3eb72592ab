WITH points AS (
    SELECT sensor_id, event_ts, road_id, road_type, zone
    FROM timed
    WHERE sensor_id || road_id || road_type || zone IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sensor_id, event_ts ORDER BY road_id, road_type, zone) = 1
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY event_ts)
              - row_number() OVER (PARTITION BY sensor_id, road_id, road_type, zone ORDER BY event_ts) AS island
    FROM points
)
SELECT sensor_id, (row_number() OVER stays)::INT AS version_no, road_id, road_type, zone,
       min(event_ts) AS valid_from, lead(min(event_ts)) OVER stays AS valid_to, count(*) AS n_instants
FROM islands
GROUP BY sensor_id, island, road_id, road_type, zone
WINDOW stays AS (PARTITION BY sensor_id ORDER BY min(event_ts))
