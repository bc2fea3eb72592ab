SELECT row_number() OVER (
           ORDER BY round(avg_speed, 6) NULLS LAST, road_id NULLS LAST, road_type NULLS LAST)::INT AS speed_rank, *
FROM (SELECT road_id, road_type, avg(average_speed) AS avg_speed FROM archive GROUP BY ALL)
QUALIFY speed_rank <= 10
