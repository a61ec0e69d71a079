-- Stored source-side audit counts next to the same counts recomputed from the click feed.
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
  FROM p),
stored AS (SELECT batch, table_name, metric, max(value) AS stored FROM m
           WHERE side = 'source' AND table_name IS NOT NULL AND metric IS NOT NULL GROUP BY ALL),
c AS (
  SELECT *,
    CASE WHEN regexp_full_match("timestamp", '\s*(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)(Z|[+-]\d{2}:\d{2})?\s*')
      THEN try_cast(
        regexp_replace("timestamp", '^\s*(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)(Z|[+-]\d{2}:\d{2})?\s*$', '\1T\2\3')
        || CASE WHEN regexp_matches("timestamp", '(Z|[+-]\d{2}:\d{2})\s*$') THEN '' ELSE 'Z' END
        AS TIMESTAMPTZ)
    END AS event_at
  FROM click_events
)
, g AS (
  SELECT *, epoch_us(event_at) // 1000000 AS s,
         lag(epoch_us(event_at) // 1000000) OVER w AS ps, row_number() OVER w AS rn
  FROM c WINDOW w AS (PARTITION BY anonymousId, partition_0 ORDER BY event_at NULLS FIRST, messageId NULLS FIRST)),
s AS (SELECT * FROM g WHERE rn = 1 OR ps IS NULL OR s IS NULL OR s - ps > 1800),
k AS (SELECT partition_0 AS batch, count(*) AS n,
             count(DISTINCT messageId) + max(CASE WHEN messageId IS NULL THEN 1 ELSE 0 END) AS d
      FROM click_events GROUP BY ALL),
sn AS (SELECT partition_0 AS batch, count(*) AS n FROM s GROUP BY ALL),
re AS (
  SELECT batch, 'log' AS table_name, metric, value FROM k,
         LATERAL (VALUES ('key_count', k.n), ('distinct_key_count', k.d), ('row_count', k.n)) v(metric, value)
  UNION ALL
  SELECT batch, 'log_session', metric, sn.n FROM sn, (VALUES ('key_count'), ('row_count')) v(metric))
SELECT stored.batch, stored.table_name, stored.metric, stored,
       coalesce(re.value, 0) AS recomputed, stored = coalesce(re.value, 0) AS matches
FROM stored LEFT JOIN re USING (batch, table_name, metric)
