-- Data-file count and total KB (two places, ties to even) per listed folder.
WITH f AS (
  SELECT batch, length,
         length > 0 AND NOT starts_with(regexp_extract(path, '[^/]*$'), '_')
                    AND NOT starts_with(regexp_extract(path, '[^/]*$'), '.') AS d
  FROM landing_files)
SELECT batch, count(*) FILTER (WHERE d) AS file_count,
       round_even(coalesce(sum(length) FILTER (WHERE d), 0) / 1024.0, 2) AS total_kb
FROM f GROUP BY ALL
