-- Searches and users per normalized keyword.
WITH k AS (SELECT lower(trim(nfc_normalize(context.page.search.keyword))) AS keyword, userId FROM procedure_events
           WHERE context.page.search.keyword IS NOT NULL)
SELECT keyword, count(*) AS searches, count(DISTINCT userId) AS users FROM k WHERE keyword <> '' GROUP BY ALL
