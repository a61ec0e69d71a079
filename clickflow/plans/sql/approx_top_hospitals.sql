-- Hospitals holding at least 1% of all hospital clicks (exact counts).
WITH k AS (
  SELECT anonymousId, "timestamp",
         CASE WHEN properties.action IS NOT NULL THEN properties.action.hospital ELSE properties.button.hospital END AS h
  FROM click_events WHERE properties.action IS NOT NULL OR properties.button IS NOT NULL),
hc AS (SELECT anonymousId, "timestamp", trim(h[1]) AS hospital_id, trim(h[2]) AS hospital_name FROM k
       WHERE trim(h[1]) IS NOT NULL AND trim(h[1]) <> ''),
t AS (SELECT hospital_id, count(*) AS clicks FROM hc GROUP BY ALL)
SELECT hospital_id, clicks FROM t WHERE clicks >= 0.01 * (SELECT sum(clicks) FROM t)
