-- One folder's data-file count, size and go/no-go.
WITH f AS (
  SELECT length, length > 0 AND NOT starts_with(regexp_extract(path, '[^/]*$'), '_')
                            AND NOT starts_with(regexp_extract(path, '[^/]*$'), '.') AS d
  FROM landing_files WHERE batch = '1734393600000')
SELECT '1734393600000' AS batch, count(*) FILTER (WHERE d) AS file_count,
       round_even(coalesce(sum(length) FILTER (WHERE d), 0) / 1024.0, 2) AS total_kb,
       count(*) FILTER (WHERE d) > 0 AS ready
FROM f
