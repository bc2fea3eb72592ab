SELECT field, spelling,
       first_value(spelling) OVER (PARTITION BY field, lower(trim(spelling, ' ')) ORDER BY count(*) DESC, spelling)
           AS usual_spelling,
       count(*) AS n_readings
FROM (UNPIVOT sensor_readings ON road_id, road_type, zone INTO NAME field VALUE spelling)
GROUP BY field, spelling
QUALIFY spelling <> usual_spelling
