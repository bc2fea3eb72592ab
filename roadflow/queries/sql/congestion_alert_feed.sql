SELECT capture_id, zone, congestion_events,
       'High Congestion detected in **' || coalesce(zone, 'unknown') || '**! ('
           || congestion_events || ' high occupancy events logged)' AS message
FROM records
WHERE folder = 'congestion_stats'
