SELECT station, CAST(count(*) AS BIGINT) AS observations, min(date) AS first_date, max(date) AS last_date
FROM observations WHERE file_year = 2010 GROUP BY station
