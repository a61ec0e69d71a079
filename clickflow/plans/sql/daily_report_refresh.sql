-- The daily service report over all rows at once.
WITH rows AS (
  SELECT true AS click, "timestamp", anonymousId, event, partition_0 FROM click_events
  UNION ALL SELECT false, "timestamp", NULL, event, partition_0 FROM procedure_events),
t AS (
  SELECT *,
    CASE WHEN regexp_full_match("timestamp", '\s*(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)(Z|[+-]\d{2}:\d{2})?\s*')
      THEN try_cast(
        regexp_replace("timestamp", '^\s*(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)(Z|[+-]\d{2}:\d{2})?\s*$', '\1T\2\3')
        || CASE WHEN regexp_matches("timestamp", '(Z|[+-]\d{2}:\d{2})\s*$') THEN '' ELSE 'Z' END
        AS TIMESTAMPTZ)
    END AS event_at
  FROM rows),
d AS (SELECT *, CAST((event_at AT TIME ZONE 'UTC') + INTERVAL 9 HOUR AS DATE) AS day FROM t WHERE event_at IS NOT NULL),
f AS (SELECT anonymousId, min(day) AS first_day FROM d WHERE click AND anonymousId IS NOT NULL GROUP BY ALL)
SELECT day, count(*) FILTER (WHERE click) AS events, count(DISTINCT anonymousId) AS visitors,
  count(DISTINCT anonymousId) FILTER (WHERE first_day = day) AS new_visitors,
  count(*) FILTER (WHERE NOT click AND event = 'Products Searched') AS searches,
  count(*) FILTER (WHERE NOT click AND event = 'Promotion Viewed') AS promotion_views,
  count(*) FILTER (WHERE NOT click AND event = 'Promotion Clicked') AS promotion_clicks,
  max(partition_0) AS last_batch
FROM d LEFT JOIN f USING (anonymousId) GROUP BY ALL
