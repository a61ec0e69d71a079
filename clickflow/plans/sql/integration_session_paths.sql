-- Per analytics-integration session: entry path, page views, searches, promotion views and clicks, first and last time.
WITH c AS (
  SELECT *,
    CASE WHEN regexp_full_match("timestamp", '\s*(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)(Z|[+-]\d{2}:\d{2})?\s*')
      THEN try_cast(
        regexp_replace("timestamp", '^\s*(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)(Z|[+-]\d{2}:\d{2})?\s*$', '\1T\2\3')
        || CASE WHEN regexp_matches("timestamp", '(Z|[+-]\d{2}:\d{2})\s*$') THEN '' ELSE 'Z' END
        AS TIMESTAMPTZ)
    END AS event_at
  FROM procedure_events
)
, l AS (SELECT integrations."Actions Amplitude".session_id AS sid, context.page.path AS path, messageId, "type", event,
               make_timestamp(epoch_us(event_at) + 32400000000) AS ts FROM c WHERE integrations."Actions Amplitude".session_id IS NOT NULL)
SELECT sid AS integrations_session_id,
       arg_min(path, (ts, messageId)) FILTER (WHERE path IS NOT NULL AND ts IS NOT NULL) AS entry_path,
       count(*) FILTER (WHERE "type" = 'page') AS page_views,
       count(*) FILTER (WHERE event = 'Products Searched') AS searches,
       count(*) FILTER (WHERE event = 'Promotion Viewed') AS promotion_views,
       count(*) FILTER (WHERE event = 'Promotion Clicked') AS promotion_clicks,
       min(ts) AS first_at, max(ts) AS last_at
FROM l GROUP BY sid
