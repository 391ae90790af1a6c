SELECT station, CAST(count(*) AS BIGINT) AS observations, min(date) AS first_date, max(date) AS last_date
FROM observations o WHERE NOT EXISTS (SELECT 1 FROM stations s WHERE s.code = o.station)
GROUP BY station
