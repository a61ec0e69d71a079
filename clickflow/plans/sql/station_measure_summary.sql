-- Per station and measure: count, mean, min and max of valid values, and the station's smallest name.
WITH u AS (
  SELECT STATION, NAME, 'TEMP' AS measure, "TEMP" AS v FROM weather_readings
  UNION ALL
  SELECT STATION, NAME, 'DEWP' AS measure, "DEWP" AS v FROM weather_readings
  UNION ALL
  SELECT STATION, NAME, 'WDSP' AS measure, "WDSP" AS v FROM weather_readings
  UNION ALL
  SELECT STATION, NAME, 'MXSPD' AS measure, "MXSPD" AS v FROM weather_readings
  UNION ALL
  SELECT STATION, NAME, 'GUST' AS measure, "GUST" AS v FROM weather_readings
  UNION ALL
  SELECT STATION, NAME, 'MAX' AS measure, "MAX" AS v FROM weather_readings
  UNION ALL
  SELECT STATION, NAME, 'MIN' AS measure, "MIN" AS v FROM weather_readings
  UNION ALL
  SELECT STATION, NAME, 'PRCP' AS measure, "PRCP" AS v FROM weather_readings),
names AS (SELECT STATION, min(NAME) AS NAME FROM weather_readings GROUP BY ALL)
SELECT u.STATION, u.measure, names.NAME, count(v) AS valid_count, avg(v) AS mean_value, min(v) AS min_value, max(v) AS max_value
FROM u JOIN names USING (STATION)
WHERE v IS NOT NULL AND v NOT IN (99.99, 999.9, 9999.9)
GROUP BY ALL
