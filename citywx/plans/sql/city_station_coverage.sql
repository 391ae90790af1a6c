SELECT CAST(year(date) AS INTEGER) AS year, CAST(count(DISTINCT station) AS BIGINT) AS city_stations,
       CAST(count(DISTINCT date) AS BIGINT) AS weather_days, CAST(count(*) AS BIGINT) AS pairs
FROM city_pairs GROUP BY 1
