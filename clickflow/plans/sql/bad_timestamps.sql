-- Per feed and folder: missing and unparseable timestamp text.
WITH c1 AS (
  SELECT *,
    CASE WHEN regexp_full_match("timestamp", '\s*(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)(Z|[+-]\d{2}:\d{2})?\s*')
      THEN try_cast(
        regexp_replace("timestamp", '^\s*(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)(Z|[+-]\d{2}:\d{2})?\s*$', '\1T\2\3')
        || CASE WHEN regexp_matches("timestamp", '(Z|[+-]\d{2}:\d{2})\s*$') THEN '' ELSE 'Z' END
        AS TIMESTAMPTZ)
    END AS event_at
  FROM click_events
)
,
c2 AS (
  SELECT *,
    CASE WHEN regexp_full_match("timestamp", '\s*(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)(Z|[+-]\d{2}:\d{2})?\s*')
      THEN try_cast(
        regexp_replace("timestamp", '^\s*(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)(Z|[+-]\d{2}:\d{2})?\s*$', '\1T\2\3')
        || CASE WHEN regexp_matches("timestamp", '(Z|[+-]\d{2}:\d{2})\s*$') THEN '' ELSE 'Z' END
        AS TIMESTAMPTZ)
    END AS event_at
  FROM procedure_events
)
, u AS (SELECT 'click' AS feed, partition_0, "timestamp", event_at FROM c1
        UNION ALL SELECT 'procedure', partition_0, "timestamp", event_at FROM c2)
SELECT feed, partition_0, count(*) AS rows,
       count(*) FILTER (WHERE "timestamp" IS NULL) AS null_text,
       count(*) FILTER (WHERE "timestamp" IS NOT NULL AND event_at IS NULL) AS unparseable
FROM u GROUP BY ALL
