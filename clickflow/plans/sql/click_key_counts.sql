-- Rows, key count (null keys included) and distinct keys (null as one value).
SELECT count(*) AS row_count,
       count(*) AS key_count,
       count(DISTINCT messageId) + max(CASE WHEN messageId IS NULL THEN 1 ELSE 0 END) AS distinct_key_count
FROM click_events
