-- Shapes of the positional hospital arrays.
WITH u AS (
  SELECT 'action' AS field, properties.action.hospital AS h FROM click_events WHERE properties.action IS NOT NULL
  UNION ALL
  SELECT 'button', properties.button.hospital FROM click_events WHERE properties.button IS NOT NULL)
SELECT field, CASE WHEN h IS NULL THEN 'null' WHEN len(h) > 2 THEN '3+' ELSE CAST(len(h) AS VARCHAR) END AS shape,
       count(*) AS rows
FROM u GROUP BY ALL
