-- Message ids delivered more than once, where, and whether the copies agree.
SELECT messageId, count(*) AS copies, count(DISTINCT partition_0) AS folders,
       count(DISTINCT {'a': anonymousId, 'c': context, 'h': hospitalId, 'p': properties, 'e': event, 't': "timestamp",
                       'y': "type", 'u': userId}) = 1 AS identical
FROM click_events WHERE messageId IS NOT NULL GROUP BY messageId HAVING count(*) > 1
