-- Per folder: events of an earlier or later UTC day than the folder, and the worst lag.
WITH c AS (
  SELECT *,
    CASE WHEN regexp_full_match("timestamp", '\s*(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)(Z|[+-]\d{2}:\d{2})?\s*')
      THEN try_cast(
        regexp_replace("timestamp", '^\s*(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)(Z|[+-]\d{2}:\d{2})?\s*$', '\1T\2\3')
        || CASE WHEN regexp_matches("timestamp", '(Z|[+-]\d{2}:\d{2})\s*$') THEN '' ELSE 'Z' END
        AS TIMESTAMPTZ)
    END AS event_at
  FROM click_events
)
, d AS (
  SELECT partition_0,
         CAST(make_timestamp(CAST(partition_0 AS BIGINT) * 1000) AS DATE) AS fd,
         CAST(make_timestamp(epoch_us(event_at)) AS DATE) AS ed
  FROM c)
SELECT partition_0, count(*) AS rows, count(ed) AS parsed,
       count(*) FILTER (WHERE ed < fd) AS late, count(*) FILTER (WHERE ed > fd) AS early,
       CAST(max(CASE WHEN ed < fd THEN date_diff('day', ed, fd) END) AS INTEGER) AS max_lag_days
FROM d GROUP BY ALL
