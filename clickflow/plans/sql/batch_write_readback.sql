-- Per folder: rows and distinct message ids (null as one value) of the stored log.
SELECT partition_0, count(*) AS row_count,
       count(DISTINCT messageId) + max(CASE WHEN messageId IS NULL THEN 1 ELSE 0 END) AS distinct_message_ids
FROM click_events GROUP BY ALL
