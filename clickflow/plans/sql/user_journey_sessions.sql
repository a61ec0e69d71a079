-- Sessions of logged-in users over both feeds.
WITH c AS (
  SELECT *,
    CASE WHEN regexp_full_match("timestamp", '\s*(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)(Z|[+-]\d{2}:\d{2})?\s*')
      THEN try_cast(
        regexp_replace("timestamp", '^\s*(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)(Z|[+-]\d{2}:\d{2})?\s*$', '\1T\2\3')
        || CASE WHEN regexp_matches("timestamp", '(Z|[+-]\d{2}:\d{2})\s*$') THEN '' ELSE 'Z' END
        AS TIMESTAMPTZ)
    END AS event_at
  FROM click_events
),
p AS (
  SELECT *,
    CASE WHEN regexp_full_match("timestamp", '\s*(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)(Z|[+-]\d{2}:\d{2})?\s*')
      THEN try_cast(
        regexp_replace("timestamp", '^\s*(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)(Z|[+-]\d{2}:\d{2})?\s*$', '\1T\2\3')
        || CASE WHEN regexp_matches("timestamp", '(Z|[+-]\d{2}:\d{2})\s*$') THEN '' ELSE 'Z' END
        AS TIMESTAMPTZ)
    END AS event_at
  FROM procedure_events
),
e AS (
  SELECT userId, event_at, 1 AS click, false AS search, false AS promo,
         coalesce(trim(CASE WHEN properties."action" IS NOT NULL THEN properties."action".hospital ELSE properties.button.hospital END[1], E' \t\n\x0b\f\r'), '') != '' AS hospital
  FROM c
  UNION ALL
  SELECT userId, event_at, 0, coalesce(event = 'Products Searched', false), coalesce(event = 'Promotion Clicked', false), false FROM p),
g AS (SELECT *, epoch_us(event_at) // 1000000 - lag(epoch_us(event_at) // 1000000) OVER (PARTITION BY userId ORDER BY event_at) AS gap
      FROM e WHERE userId IS NOT NULL AND event_at IS NOT NULL),
s AS (SELECT *, sum(CASE WHEN gap IS NULL OR gap > 1800 THEN 1 ELSE 0 END) OVER (PARTITION BY userId ORDER BY event_at) AS n FROM g)
SELECT userId, CAST(n AS BIGINT) AS session_number, min(event_at) AS session_start_at, max(event_at) AS last_event_at,
       count(*) FILTER (WHERE click = 1) AS click_rows, count(*) FILTER (WHERE click = 0) AS procedure_rows,
       count(*) FILTER (WHERE search) AS searches, count(*) FILTER (WHERE promo) AS promotion_clicks, count(*) FILTER (WHERE hospital) AS hospital_clicks
FROM s GROUP BY userId, n
