-- The valid MAX reading with the largest value, ties to the smallest descriptive columns.
SELECT STATION, "DATE", LATITUDE, LONGITUDE, ELEVATION, NAME, "MAX" AS value
FROM weather_readings WHERE "MAX" IS NOT NULL AND "MAX" NOT IN (99.99, 999.9, 9999.9)
ORDER BY value DESC, STATION NULLS FIRST, "DATE" NULLS FIRST, LATITUDE NULLS FIRST, LONGITUDE NULLS FIRST,
         ELEVATION NULLS FIRST, NAME NULLS FIRST
LIMIT 1
