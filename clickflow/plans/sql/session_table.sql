-- Sessions by the 30-minute inactivity rule, in a single window per visitor.
WITH c AS (
  SELECT anonymousId, messageId,
    CASE WHEN regexp_full_match("timestamp", '\s*(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)(Z|[+-]\d{2}:\d{2})?\s*')
      THEN try_cast(
        regexp_replace("timestamp", '^\s*(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)(Z|[+-]\d{2}:\d{2})?\s*$', '\1T\2\3')
        || CASE WHEN regexp_matches("timestamp", '(Z|[+-]\d{2}:\d{2})\s*$') THEN '' ELSE 'Z' END
        AS TIMESTAMPTZ)
    END AS event_at
  FROM click_events),
g AS (
  SELECT *, epoch_us(event_at) // 1000000
            - lag(epoch_us(event_at) // 1000000) OVER (PARTITION BY anonymousId ORDER BY event_at NULLS FIRST, messageId NULLS FIRST) AS gap,
            row_number() OVER (PARTITION BY anonymousId ORDER BY event_at NULLS FIRST, messageId NULLS FIRST) AS rn
  FROM c),
s AS (SELECT * FROM g WHERE rn = 1 OR gap IS NULL OR gap > 1800)
SELECT anonymousId || '-' || CAST(row_number() OVER w AS VARCHAR) AS session_id,
       anonymousId AS anonymousid, event_at AS session_start_at, lead(event_at) OVER w AS next_session_start_at
FROM s
WINDOW w AS (PARTITION BY anonymousId ORDER BY event_at NULLS FIRST, messageId NULLS FIRST)
