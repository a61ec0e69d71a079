-- Per Sunday-start week, the ten most-clicked hospitals.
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
, k AS (
  SELECT CAST(make_timestamp(epoch_us(event_at) + 32400000000) AS DATE) AS d,
         CASE WHEN properties.action IS NOT NULL THEN properties.action.hospital ELSE properties.button.hospital END AS h
  FROM c WHERE properties.action IS NOT NULL OR properties.button IS NOT NULL),
w AS (SELECT d - CAST(dayofweek(d) AS INTEGER) AS ywd, trim(h[1]) AS hospital_id FROM k
      WHERE trim(h[1]) IS NOT NULL AND trim(h[1]) <> '' AND d IS NOT NULL),
n AS (SELECT ywd, hospital_id, count(*) AS clicks FROM w GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY ywd ORDER BY clicks DESC, hospital_id) AS rank FROM n)
SELECT ywd, CAST(rank AS INTEGER) AS rank, hospital_id, clicks FROM r WHERE rank <= 10
