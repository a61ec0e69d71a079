-- The session table computed within each landing folder.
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
, g AS (
  SELECT *, epoch_us(event_at) // 1000000 AS s,
         lag(epoch_us(event_at) // 1000000) OVER w AS ps, row_number() OVER w AS rn
  FROM c WINDOW w AS (PARTITION BY anonymousId, partition_0 ORDER BY event_at NULLS FIRST, messageId NULLS FIRST)),
s AS (SELECT * FROM g WHERE rn = 1 OR ps IS NULL OR s IS NULL OR s - ps > 1800)
SELECT anonymousId || '-' || CAST(row_number() OVER w AS VARCHAR) AS session_id, anonymousId AS anonymousid,
       event_at AS session_start_at, lead(event_at) OVER w AS next_session_start_at, partition_0
FROM s WINDOW w AS (PARTITION BY anonymousId, partition_0 ORDER BY event_at NULLS FIRST, messageId NULLS FIRST)
