-- One readable line per extreme reading.
WITH e AS (
WITH u AS (UNPIVOT (SELECT STATION, "DATE", LATITUDE, LONGITUDE, ELEVATION, NAME, "MAX", TEMP, GUST, WDSP, PRCP FROM weather_readings)
           ON "MAX", TEMP, GUST, WDSP, PRCP INTO NAME measure VALUE value),
r AS (SELECT *, row_number() OVER (PARTITION BY measure ORDER BY value DESC, STATION NULLS FIRST, "DATE" NULLS FIRST,
                 LATITUDE NULLS FIRST, LONGITUDE NULLS FIRST, ELEVATION NULLS FIRST, NAME NULLS FIRST) AS rn
      FROM u WHERE value NOT IN (99.99, 999.9, 9999.9)),
d(measure, description, units) AS (VALUES
  ('MAX', 'Highest temperature', '°F'), ('TEMP', 'Highest all-day average temperature', '°F'),
  ('GUST', 'Highest wind gust', 'mph'), ('WDSP', 'Highest average wind speed', 'mph'),
  ('PRCP', 'Highest precipitation', 'inches'))
SELECT r.measure, description, units, value, STATION, "DATE", LATITUDE, LONGITUDE, ELEVATION, NAME
FROM r JOIN d USING (measure) WHERE rn = 1
)
SELECT measure, coalesce(description, 'None') || ': ' || coalesce(CAST(value AS VARCHAR), 'None') || coalesce(units, 'None') || ' on ' || coalesce(strftime("DATE", '%Y-%m-%d'), 'None') || ' at ' || coalesce(NAME, 'None') || ' (' || coalesce(CAST(LATITUDE AS VARCHAR), 'None') || ', ' || coalesce(CAST(LONGITUDE AS VARCHAR), 'None') || ')' AS line FROM e
