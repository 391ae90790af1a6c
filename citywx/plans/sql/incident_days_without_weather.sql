SELECT date, CAST(count(*) AS BIGINT) AS incidents
FROM incidents i WHERE NOT EXISTS (SELECT 1 FROM daily_weather d WHERE d.date = i.date)
GROUP BY date
