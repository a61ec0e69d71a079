-- Most sessions open at once on each Korean day. A peak begins where a session or the day begins.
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
s AS (SELECT anonymousId, seq, min(event_at) AS a, max(event_at) AS b FROM m
      WHERE anonymousId IS NOT NULL AND event_at IS NOT NULL GROUP BY ALL),
k AS (SELECT *, unnest(generate_series(CAST((a AT TIME ZONE 'UTC') + INTERVAL 9 HOUR AS DATE), CAST((b AT TIME ZONE 'UTC') + INTERVAL 9 HOUR AS DATE), INTERVAL 1 DAY)) AS d FROM s),
opened AS (SELECT CAST(d AS DATE) AS day, greatest(epoch_us(a), epoch_us(d) - 32400000000) AS a, epoch_us(b) AS b FROM k),
p AS (SELECT x.day, x.a, count(*) AS n FROM (SELECT DISTINCT day, a FROM opened) x JOIN opened AS y ON y.day = x.day AND y.a <= x.a AND y.b >= x.a GROUP BY ALL)
SELECT day, (SELECT count(*) FROM opened WHERE opened.day = p.day) AS sessions, max(n) AS peak,
       make_timestamptz(arg_max(a, (n, -a))) AS peak_at
FROM p GROUP BY day
