-- The lake's lines that aren't blank.
SELECT * FROM payloads WHERE file_name IS NOT NULL AND NOT is_blank
