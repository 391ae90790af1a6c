SELECT CAST(floor(mean_temperature / 10) * 10 AS INTEGER) AS band_start, CAST(count(*) AS BIGINT) AS days,
       CAST(sum(incidents) AS BIGINT) AS incidents, sum(incidents) / count(*) AS incidents_per_day
FROM daily_series GROUP BY 1
