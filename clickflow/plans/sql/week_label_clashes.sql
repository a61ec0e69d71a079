-- Week labels naming two weeks, and weeks with two labels, in both logs.
WITH c1 AS (
  SELECT *,
    CASE WHEN regexp_full_match("timestamp", '\s*(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)(Z|[+-]\d{2}:\d{2})?\s*')
      THEN try_cast(
        regexp_replace("timestamp", '^\s*(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)(Z|[+-]\d{2}:\d{2})?\s*$', '\1T\2\3')
        || CASE WHEN regexp_matches("timestamp", '(Z|[+-]\d{2}:\d{2})\s*$') THEN '' ELSE 'Z' END
        AS TIMESTAMPTZ)
    END AS event_at
  FROM click_events
),
c2 AS (
  SELECT *,
    CASE WHEN regexp_full_match("timestamp", '\s*(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)(Z|[+-]\d{2}:\d{2})?\s*')
      THEN try_cast(
        regexp_replace("timestamp", '^\s*(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)(Z|[+-]\d{2}:\d{2})?\s*$', '\1T\2\3')
        || CASE WHEN regexp_matches("timestamp", '(Z|[+-]\d{2}:\d{2})\s*$') THEN '' ELSE 'Z' END
        AS TIMESTAMPTZ)
    END AS event_at
  FROM procedure_events
)
, u AS (
  SELECT 'click' AS log, d - CAST(dayofweek(d) AS INTEGER) AS week_start,
         CAST(year(d + 1) AS VARCHAR) || '-' || CAST(week(d + 1) AS VARCHAR) AS yw
  FROM (SELECT CAST(make_timestamp(epoch_us(event_at) + 32400000000) AS DATE) AS d FROM c1)
  UNION ALL
  SELECT 'procedure', CAST(date_trunc('week', d) AS DATE), CAST(year(d) AS VARCHAR) || '-' || CAST(week(d) AS VARCHAR)
  FROM (SELECT CAST(make_timestamp(epoch_us(event_at) + 32400000000) AS DATE) AS d FROM c2)),
p AS (SELECT log, week_start, yw, count(*) AS rows FROM u WHERE week_start IS NOT NULL GROUP BY ALL)
SELECT log, week_start, yw, rows FROM p
WHERE (SELECT count(DISTINCT q.yw) FROM p q WHERE q.log = p.log AND q.week_start = p.week_start) > 1
   OR (SELECT count(DISTINCT q.week_start) FROM p q WHERE q.log = p.log AND q.yw = p.yw) > 1
