-- Promotion views and clicks per cleaned slot position.
WITH p AS (
  SELECT event, trim(properties.position) AS t FROM procedure_events
  WHERE event IN ('Promotion Viewed', 'Promotion Clicked') AND properties.promotion_id IS NOT NULL)
SELECT CASE WHEN regexp_full_match(t, '[0-9]+') THEN coalesce(nullif(ltrim(t, '0'), ''), '0') ELSE t END AS position,
       count(*) FILTER (WHERE event = 'Promotion Viewed') AS views,
       count(*) FILTER (WHERE event = 'Promotion Clicked') AS clicks
FROM p GROUP BY ALL
