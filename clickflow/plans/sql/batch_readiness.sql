-- Every expected daily folder with its inventory and ready flag.
WITH f AS (
  SELECT batch, length,
         length > 0 AND NOT starts_with(regexp_extract(path, '[^/]*$'), '_')
                    AND NOT starts_with(regexp_extract(path, '[^/]*$'), '.') AS d
  FROM landing_files),
inv AS (
  SELECT batch, count(*) FILTER (WHERE d) AS file_count,
         round_even(coalesce(sum(length) FILTER (WHERE d), 0) / 1024.0, 2) AS total_kb
  FROM f GROUP BY ALL),
cal AS (SELECT CAST(range AS VARCHAR) AS batch, make_timestamp(range * 1000) AS batch_start
        FROM range(1734307200000, 1736640000001, 86400000))
SELECT cal.batch, cal.batch_start, coalesce(file_count, 0) AS file_count, coalesce(total_kb, 0.0) AS total_kb,
       coalesce(file_count, 0) > 0 AS ready
FROM cal LEFT JOIN inv USING (batch)
