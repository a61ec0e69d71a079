-- Six audit rows of the event log; a complete write gives equal sides.
WITH k AS (SELECT count(*) AS n,
                  count(DISTINCT messageId) + max(CASE WHEN messageId IS NULL THEN 1 ELSE 0 END) AS d
           FROM click_events)
SELECT 'log' AS table_name, side, metric, value
FROM k, (VALUES ('source'), ('loaded')) s(side),
     LATERAL (VALUES ('key_count', n), ('distinct_key_count', d), ('row_count', n)) m(metric, value)
