SELECT file_path, min(landed_at) AS landed_at, count(*) AS lines,
       count(*) FILTER (WHERE regexp_matches(line, '^\s*$')) AS blank
FROM (SELECT file_path, line_no, any_value(landed_at) AS landed_at, any_value(line) AS line
      FROM gcp_export_lines GROUP BY file_path, line_no)
WHERE regexp_extract(file_path, 'folder1/([0-9]{8})', 1) = '20240319'
GROUP BY file_path
