-- Activity per analytics-integration session id.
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
SELECT integrations."Actions Amplitude".session_id AS integrations_session_id, count(*) AS events,
       count(DISTINCT userId) AS users, min(make_timestamp(epoch_us(event_at) + 32400000000)) AS first_at, max(make_timestamp(epoch_us(event_at) + 32400000000)) AS last_at
FROM c WHERE integrations."Actions Amplitude".session_id IS NOT NULL GROUP BY ALL
