-- One batch's stored audit side by side, with the next folder to process.
WITH rep AS (
WITH j AS (SELECT * FROM audit_rows WHERE ends_with(file, '.json')),
t AS (
  SELECT *, metric IN ('s3MessageidCount', 'distinctCount', 'TotalCount', 'redShiftMessageidCount',
                       's3SessionidCount', 'totalCount', 'redShiftSessionidCount') AS ten
  FROM j),
p AS (SELECT *, row_number() OVER (PARTITION BY batch, ten ORDER BY file, line) AS pos FROM t),
m AS (
  SELECT batch, value,
    CASE WHEN ten THEN ['log','log','log','log','log','log','log_session','log_session','log_session','log_session'][pos]
         WHEN metric IN ('DL_pk_count','distinct_DL_pk_count','DL_total_row_count','DW_pk_count','distinct_DW_pk_count','DW_total_row_count') THEN 'log' END AS table_name,
    CASE WHEN ten THEN ['source','source','source','loaded','loaded','loaded','source','source','loaded','loaded'][pos]
         WHEN metric LIKE '%DL%' THEN 'source' WHEN metric LIKE '%DW%' THEN 'loaded' END AS side,
    CASE WHEN ten THEN ['key_count','distinct_key_count','row_count','key_count','distinct_key_count','row_count','key_count','row_count','key_count','row_count'][pos]
         WHEN metric IN ('DL_pk_count','DW_pk_count') THEN 'key_count'
         WHEN metric IN ('distinct_DL_pk_count','distinct_DW_pk_count') THEN 'distinct_key_count'
         WHEN metric IN ('DL_total_row_count','DW_total_row_count') THEN 'row_count' END AS metric
  FROM p)
SELECT batch, table_name, metric, max(value) FILTER (WHERE side = 'source') AS source,
       max(value) FILTER (WHERE side = 'loaded') AS loaded,
       max(value) FILTER (WHERE side = 'source') - max(value) FILTER (WHERE side = 'loaded') AS difference,
       coalesce(max(value) FILTER (WHERE side = 'source') = max(value) FILTER (WHERE side = 'loaded'), false) AS matches
FROM m WHERE table_name IS NOT NULL AND metric IS NOT NULL GROUP BY ALL
)
SELECT batch, table_name, metric, source, loaded, difference, matches, '1734480000000' AS next_batch
FROM rep WHERE batch = '1734393600000'
