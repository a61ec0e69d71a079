-- Station-days reported more than once, and whether the copies agree.
SELECT STATION, "DATE", count(*) AS copies, count(DISTINCT w) = 1 AS identical
FROM (SELECT STATION, "DATE", weather_readings AS w FROM weather_readings)
GROUP BY ALL HAVING count(*) > 1
