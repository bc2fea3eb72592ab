SELECT *, hour(event_ts) IN (7, 8, 9, 17, 18, 19) AS is_rush_hour FROM with_instants
