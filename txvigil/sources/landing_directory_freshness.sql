-- Per landing directory: data files, lines, newest data-file time and the
-- presence of a _SUCCESS marker.
WITH d AS (
  SELECT regexp_extract(file_path, '^(.*)/[^/]*$', 1) AS directory,
         regexp_extract(file_path, '([^/]*)$', 1) AS name,
         file_path, file_mtime, line_no
  FROM landed_files
)
SELECT directory,
       count(DISTINCT CASE WHEN NOT (starts_with(name, '_') OR starts_with(name, '.')) THEN file_path END) AS n_files,
       count(*) FILTER (WHERE NOT (starts_with(name, '_') OR starts_with(name, '.')) AND line_no IS NOT NULL) AS n_lines,
       max(CASE WHEN NOT (starts_with(name, '_') OR starts_with(name, '.')) THEN file_mtime END) AS newest_mtime,
       bool_or(name = '_SUCCESS') AS complete
FROM d
GROUP BY directory
