SELECT folder_date, folder_zone, count(DISTINCT file_name) AS n_files,
       count(*) FILTER (NOT regexp_full_match(line, '\s*')) AS n_rows, sum(strlen(line))::BIGINT AS n_bytes,
       timezone('UTC', min(landed_at)) AS first_landed, timezone('UTC', max(landed_at)) AS last_landed
FROM lake_lines
GROUP BY ALL
