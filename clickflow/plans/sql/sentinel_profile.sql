-- Per measure: rows, nulls, each no-reading sentinel, and valid values.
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
  SELECT STATION, NAME, 'PRCP' AS measure, "PRCP" AS v FROM weather_readings)
SELECT measure, count(*) AS total, count(*) FILTER (WHERE v IS NULL) AS null_count,
       count(*) FILTER (WHERE v = 99.99) AS n_99_99, count(*) FILTER (WHERE v = 999.9) AS n_999_9,
       count(*) FILTER (WHERE v = 9999.9) AS n_9999_9,
       count(*) FILTER (WHERE v IS NOT NULL AND v NOT IN (99.99, 999.9, 9999.9)) AS valid_count
FROM u GROUP BY ALL
