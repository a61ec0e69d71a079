-- Distinct visitors, users and events per Sunday-start Korean week, with its labels.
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
, k AS (SELECT *, CAST(make_timestamp(epoch_us(event_at) + 32400000000) AS DATE) AS d FROM c),
l AS (SELECT anonymousId, userId, d - CAST(dayofweek(d) AS INTEGER) AS ywd,
             CAST(year(d + 1) AS VARCHAR) || '-' || CAST(week(d + 1) AS VARCHAR) AS yw FROM k)
SELECT ywd, string_agg(DISTINCT yw, ',' ORDER BY yw) AS yw_labels, count(DISTINCT anonymousId) AS visitors,
       count(DISTINCT userId) AS users, count(*) AS events
FROM l GROUP BY ywd
