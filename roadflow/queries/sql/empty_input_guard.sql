SELECT count(*) = 0 AS is_empty, count(*) AS n_readings FROM landed
