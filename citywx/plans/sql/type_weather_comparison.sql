SELECT t.primary_type, t.count AS incidents, t.mean_temp,
       t.clear / t.count * 100 AS pct_clear, t.rain / t.count * 100 AS pct_rain,
       t.snow / t.count * 100 AS pct_snow, t.fog / t.count * 100 AS pct_fog,
       (t.rain / t.count * 100) / (SELECT CASE WHEN rain > 0 THEN rain / count * 100 END FROM city_baseline) AS rain_ratio
FROM type_weather t
