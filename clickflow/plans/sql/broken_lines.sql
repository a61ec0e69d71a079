-- Per feed and folder: rows, and rows where every field but the folder is null.
WITH u AS (
  SELECT 'click' AS feed, partition_0,
         anonymousId IS NULL AND context IS NULL AND messageId IS NULL AND hospitalId IS NULL
         AND properties IS NULL AND event IS NULL AND "timestamp" IS NULL AND "type" IS NULL
         AND userId IS NULL AS broken
  FROM click_events
  UNION ALL
  SELECT 'procedure', partition_0,
         category IS NULL AND context IS NULL AND event IS NULL AND messageId IS NULL AND name IS NULL
         AND properties IS NULL AND integrations IS NULL AND "timestamp" IS NULL AND traits IS NULL
         AND "type" IS NULL AND userId IS NULL AND version IS NULL
  FROM procedure_events)
SELECT feed, partition_0, count(*) AS rows, count(*) FILTER (WHERE broken) AS broken FROM u GROUP BY ALL
