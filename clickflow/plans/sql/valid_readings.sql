-- Descriptive columns and MAX as value, valid readings only.
SELECT STATION, "DATE", LATITUDE, LONGITUDE, ELEVATION, NAME, "MAX" AS value
FROM weather_readings WHERE "MAX" IS NOT NULL AND "MAX" NOT IN (99.99, 999.9, 9999.9)
