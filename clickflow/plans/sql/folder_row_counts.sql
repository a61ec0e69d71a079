-- Per feed and folder: rows, null ids, distinct ids and ids repeated in the folder.
WITH u AS (SELECT 'click' AS feed, partition_0, messageId FROM click_events
           UNION ALL SELECT 'procedure', partition_0, messageId FROM procedure_events),
     i AS (SELECT feed, partition_0, messageId, count(*) AS n FROM u GROUP BY ALL)
SELECT feed, partition_0, sum(n) AS rows,
       coalesce(sum(n) FILTER (WHERE messageId IS NULL), 0) AS null_ids,
       count(messageId) AS distinct_ids,
       count(messageId) FILTER (WHERE n > 1) AS repeated_ids
FROM i GROUP BY ALL
