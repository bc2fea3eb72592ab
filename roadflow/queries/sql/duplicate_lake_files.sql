SELECT folder_date, folder_zone, file_name,
       first_value(file_name) OVER (PARTITION BY folder_date, folder_zone, content ORDER BY landed_at, file_name)
           AS original_file,
       len(content) AS n_lines
FROM (SELECT folder_date, folder_zone, file_name, min(landed_at) AS landed_at,
             list((line_no, line) ORDER BY line_no) AS content
      FROM lake_lines GROUP BY ALL)
QUALIFY file_name <> original_file
