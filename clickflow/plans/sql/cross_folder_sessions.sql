-- Sessions whose events landed in more than one folder.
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
         lag(epoch_us(event_at) // 1000000) OVER w AS ps,
         row_number() OVER w AS rn
  FROM c WINDOW w AS (PARTITION BY anonymousId ORDER BY event_at NULLS FIRST, messageId NULLS FIRST)),
o AS (SELECT *, rn = 1 OR ps IS NULL OR s IS NULL OR s - ps > 1800 AS opens FROM g),
m AS (SELECT *, sum(CAST(opens AS INTEGER)) OVER (PARTITION BY anonymousId ORDER BY event_at NULLS FIRST, messageId NULLS FIRST
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seq FROM o)
SELECT anonymousId || '-' || CAST(seq AS VARCHAR) AS session_id, count(DISTINCT partition_0) AS folder_count,
       arg_min(partition_0, CAST(partition_0 AS HUGEINT)) AS first_folder,
       arg_max(partition_0, CAST(partition_0 AS HUGEINT)) AS last_folder
FROM m WHERE anonymousId IS NOT NULL GROUP BY anonymousId, seq HAVING count(DISTINCT partition_0) > 1
