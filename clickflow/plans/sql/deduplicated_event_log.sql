-- Each event once, with its first folder. Rows are compared as texts of all columns but the folder.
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
k AS (SELECT messageId, anonymousId, "type", event, event_at, partition_0,
             struct_pack(a := anonymousId, c := context, m := messageId, h := hospitalId, p := properties, e := event, t := "timestamp", y := "type", u := userId) AS k FROM c)
SELECT any_value(messageId) AS messageId, any_value(anonymousId) AS anonymousId, any_value("type") AS "type", any_value(event) AS event,
       any_value(event_at) AS event_at, CAST(any_value(event_at) AT TIME ZONE 'UTC' AS DATE) AS event_day, min(partition_0) AS first_batch
FROM k
WHERE k.a IS NOT NULL OR k.c IS NOT NULL OR k.m IS NOT NULL OR k.h IS NOT NULL OR k.p IS NOT NULL OR k.e IS NOT NULL OR k.t IS NOT NULL OR k.y IS NOT NULL OR k.u IS NOT NULL
GROUP BY k
