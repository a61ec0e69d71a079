-- Events and visitors by Korean weekday (1 = Sunday) and hour.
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
, k AS (SELECT *, make_timestamp(epoch_us(event_at) + 32400000000) AS kst FROM c WHERE event_at IS NOT NULL)
SELECT CAST(dayofweek(kst) + 1 AS INTEGER) AS weekday, CAST(hour(kst) AS INTEGER) AS hour,
       count(*) AS events, count(DISTINCT anonymousId) AS visitors
FROM k GROUP BY ALL
