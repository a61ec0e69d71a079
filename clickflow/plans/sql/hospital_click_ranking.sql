-- The 20 most-clicked hospitals with visitors and most frequent name.
WITH k AS (
  SELECT anonymousId, "timestamp",
         CASE WHEN properties.action IS NOT NULL THEN properties.action.hospital ELSE properties.button.hospital END AS h
  FROM click_events WHERE properties.action IS NOT NULL OR properties.button IS NOT NULL),
hc AS (SELECT anonymousId, "timestamp", trim(h[1]) AS hospital_id, trim(h[2]) AS hospital_name FROM k
       WHERE trim(h[1]) IS NOT NULL AND trim(h[1]) <> ''),
t AS (SELECT hospital_id, count(*) AS clicks, count(DISTINCT anonymousId) AS visitors FROM hc GROUP BY ALL
      ORDER BY clicks DESC, hospital_id LIMIT 20),
nm AS (SELECT hospital_id, nfc_normalize(hospital_name) AS nm, count(*) AS n FROM hc WHERE hospital_name IS NOT NULL GROUP BY ALL),
best AS (SELECT hospital_id, arg_min(nm, (-n, nm)) AS hospital_name FROM nm GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY clicks DESC, hospital_id) AS INTEGER) AS rank, t.hospital_id, best.hospital_name, clicks, visitors
FROM t LEFT JOIN best USING (hospital_id)
