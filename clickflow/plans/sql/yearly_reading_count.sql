-- Readings dated in 2024, repeats and invalid values included.
SELECT CAST(2024 AS INTEGER) AS year, count(*) AS reading_count FROM weather_readings WHERE year("DATE") = 2024
