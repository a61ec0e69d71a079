-- The ten hospitals most like each in who viewed them.
WITH v AS (SELECT DISTINCT userId, trim(hospitalId, E' \t\n\x0b\f\r') AS h FROM click_events
           WHERE "type" = 'page' AND userId IS NOT NULL AND trim(hospitalId, E' \t\n\x0b\f\r') != ''),
n AS (SELECT h, count(*) AS n FROM v GROUP BY ALL),
p AS (SELECT a.h AS a, b.h AS b, count(*) AS s FROM v AS a JOIN v AS b ON a.userId = b.userId AND a.h != b.h GROUP BY ALL),
r AS (SELECT a, b, s, s / (x.n + y.n - s) AS similarity FROM p JOIN n AS x ON x.h = a JOIN n AS y ON y.h = b),
k AS (SELECT *, row_number() OVER (PARTITION BY a ORDER BY similarity DESC, s DESC, b) AS rank FROM r)
SELECT a AS hospital_id, CAST(rank AS INTEGER) AS rank, b AS companion_id, s AS shared_users, similarity FROM k WHERE rank <= 10
