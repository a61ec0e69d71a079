-- Views, clicks, distinct users and click-through rate per promotion.
SELECT properties.promotion_id AS promotion_id,
       count(*) FILTER (WHERE event = 'Promotion Viewed') AS views,
       count(*) FILTER (WHERE event = 'Promotion Clicked') AS clicks,
       count(DISTINCT userId) AS users,
       CASE WHEN count(*) FILTER (WHERE event = 'Promotion Viewed') > 0
            THEN count(*) FILTER (WHERE event = 'Promotion Clicked') / count(*) FILTER (WHERE event = 'Promotion Viewed') END AS ctr
FROM procedure_events
WHERE event IN ('Promotion Viewed', 'Promotion Clicked') AND properties.promotion_id IS NOT NULL
GROUP BY ALL
