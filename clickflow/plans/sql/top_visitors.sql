-- The 20 visitors with the most events and their share of all rows.
WITH v AS (SELECT anonymousId, count(*) AS events FROM click_events WHERE anonymousId IS NOT NULL GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY events DESC, anonymousId) AS INTEGER) AS rank, anonymousId, events,
       events / (SELECT count(*) FROM click_events) AS share
FROM v ORDER BY events DESC, anonymousId LIMIT 20
