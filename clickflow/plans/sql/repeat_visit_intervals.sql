-- Days between the sessions in which a visitor viewed a hospital.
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
  FROM c WINDOW w AS (PARTITION BY anonymousId ORDER BY event_at NULLS FIRST, messageId NULLS FIRST, partition_0 NULLS FIRST)),
o AS (SELECT *, rn = 1 OR ps IS NULL OR s IS NULL OR s - ps > 1800 AS opens FROM g),
m AS (SELECT *, sum(CAST(opens AS INTEGER)) OVER (PARTITION BY anonymousId ORDER BY event_at NULLS FIRST, messageId NULLS FIRST, partition_0 NULLS FIRST
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seq FROM o),
s AS (SELECT anonymousId, seq, min(event_at) AS start FROM m WHERE anonymousId IS NOT NULL GROUP BY ALL),
v AS (SELECT DISTINCT anonymousId, seq, trim(hospitalId, E' \t\n\x0b\f\r') AS hospital_id FROM m
      WHERE "type" = 'page' AND event_at IS NOT NULL AND anonymousId IS NOT NULL AND trim(hospitalId, E' \t\n\x0b\f\r') != ''),
d AS (SELECT hospital_id, anonymousId,
             (epoch_us(start) - lag(epoch_us(start)) OVER (PARTITION BY hospital_id, anonymousId ORDER BY start)) / 86400e6 AS days
      FROM v JOIN s USING (anonymousId, seq)),
r AS (SELECT hospital_id, anonymousId, count(*) AS n FROM d GROUP BY ALL)
SELECT hospital_id, count(DISTINCT anonymousId) AS visitors,
       (SELECT count(*) FROM r WHERE r.hospital_id = d.hospital_id AND n > 1) AS returning_visitors,
       count(*) AS visits, count(days) AS intervals, avg(days) AS mean_days, median(days) AS median_days
FROM d GROUP BY hospital_id
