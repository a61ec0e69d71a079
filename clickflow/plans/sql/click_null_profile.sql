-- Null count of every event-log column.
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
, n AS (SELECT count(*) AS rows,
  count(*) FILTER (WHERE anonymousId IS NULL) AS "anonymousId",
  count(*) FILTER (WHERE context.userAgent IS NULL) AS "context_useragent",
  count(*) FILTER (WHERE context.ip IS NULL) AS "context_ip",
  count(*) FILTER (WHERE context.locale IS NULL) AS "context_locale",
  count(*) FILTER (WHERE context.page.url IS NULL) AS "context_page_url",
  count(*) FILTER (WHERE messageId IS NULL) AS "messageId",
  count(*) FILTER (WHERE properties.path IS NULL) AS "properties_path",
  count(*) FILTER (WHERE properties.page IS NULL) AS "properties_page",
  count(*) FILTER (WHERE properties.button.name IS NULL) AS "properties_button_name",
  count(*) FILTER (WHERE properties.action.name IS NULL) AS "properties_action_name",
  count(*) FILTER (WHERE properties.action.hospital[1] IS NULL) AS "properties_action_hospital_id",
  count(*) FILTER (WHERE properties.action.hospital[2] IS NULL) AS "properties_action_hospital_name",
  count(*) FILTER (WHERE properties.button.hospital[1] IS NULL) AS "properties_button_hospital_num",
  count(*) FILTER (WHERE properties.button.hospital[2] IS NULL) AS "properties_button_hospital_name",
  count(*) FILTER (WHERE properties.properties.hospitalId IS NULL) AS "properties_properties_hospitalid",
  count(*) FILTER (WHERE properties.properties.pageName IS NULL) AS "properties_properties_pagename",
  count(*) FILTER (WHERE properties.properties.routeName IS NULL) AS "properties_properties_routename",
  count(*) FILTER (WHERE properties.properties."to" IS NULL) AS "properties_properties_to",
  count(*) FILTER (WHERE properties IS NULL) AS "properties",
  count(*) FILTER (WHERE event IS NULL) AS "event",
  count(*) FILTER (WHERE event_at IS NULL) AS "timestamp",
  count(*) FILTER (WHERE event_at IS NULL) AS "yw",
  count(*) FILTER (WHERE event_at IS NULL) AS "ywd",
  count(*) FILTER (WHERE event_at IS NULL) AS "ym",
  count(*) FILTER (WHERE event_at IS NULL) AS "ymd",
  count(*) FILTER (WHERE "type" IS NULL) AS "type",
  count(*) FILTER (WHERE userId IS NULL) AS "userId",
  count(*) FILTER (WHERE partition_0 IS NULL) AS "partition_0"
  FROM c)
SELECT column_name, rows, null_count FROM (UNPIVOT n ON "anonymousId", "context_useragent", "context_ip", "context_locale", "context_page_url", "messageId", "properties_path", "properties_page", "properties_button_name", "properties_action_name", "properties_action_hospital_id", "properties_action_hospital_name", "properties_button_hospital_num", "properties_button_hospital_name", "properties_properties_hospitalid", "properties_properties_pagename", "properties_properties_routename", "properties_properties_to", "properties", "event", "timestamp", "yw", "ywd", "ym", "ymd", "type", "userId", "partition_0" INTO NAME column_name VALUE null_count)
