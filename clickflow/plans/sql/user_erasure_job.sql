-- Rows erased and kept for all users with an identify call.
WITH q AS (SELECT DISTINCT userId FROM procedure_events WHERE "type" = 'identify' AND userId IS NOT NULL),
r AS (SELECT 'click' AS feed, partition_0, userId, anonymousId AS link FROM click_events
      UNION ALL SELECT 'procedure', partition_0, userId, traits.customerId FROM procedure_events),
l AS (SELECT DISTINCT feed, link FROM r SEMI JOIN q USING (userId) WHERE link IS NOT NULL),
m AS (SELECT r.*, q.userId IS NOT NULL AS by_user, r.userId IS NULL AND l.link IS NOT NULL AS by_link
      FROM r LEFT JOIN q ON q.userId = r.userId LEFT JOIN l ON l.feed = r.feed AND l.link = r.link)
SELECT feed, partition_0, count(*) AS rows, count(*) FILTER (WHERE by_user) AS erased_by_user,
       count(*) FILTER (WHERE by_link) AS erased_by_link, count(*) FILTER (WHERE NOT by_user AND NOT by_link) AS kept
FROM m GROUP BY ALL
