-- Per month and reported measure, the largest valid reading.
WITH u AS (UNPIVOT (SELECT strftime("DATE", '%Y-%m') AS month, STATION, "DATE", LATITUDE, LONGITUDE, ELEVATION, NAME,
                           "MAX", TEMP, GUST, WDSP, PRCP FROM weather_readings)
           ON "MAX", TEMP, GUST, WDSP, PRCP INTO NAME measure VALUE value),
r AS (SELECT *, row_number() OVER (PARTITION BY month, measure ORDER BY value DESC, STATION NULLS FIRST, "DATE" NULLS FIRST,
                 LATITUDE NULLS FIRST, LONGITUDE NULLS FIRST, ELEVATION NULLS FIRST, NAME NULLS FIRST) AS rn
      FROM u WHERE value NOT IN (99.99, 999.9, 9999.9))
SELECT month, measure, value, STATION, "DATE", LATITUDE, LONGITUDE, ELEVATION, NAME FROM r WHERE rn = 1
