SELECT file_path, line, list_sort(list_distinct(list(line_no))) AS line_nos, count(*) AS rows
FROM gcp_export_lines WHERE NOT regexp_matches(line, '^\s*$')
GROUP BY file_path, line HAVING count(*) > 1
