WITH days AS (
  SELECT CAST(sum(rain) AS BIGINT) AS rain_days, CAST(sum(snow) AS BIGINT) AS snow_days,
         CAST(sum(CASE WHEN rain = 0 AND snow = 0 THEN 1 ELSE 0 END) AS BIGINT) AS dry_days
  FROM daily_weather),
counts AS (
  SELECT c.community,
         CAST(sum(d.rain) AS BIGINT) AS incidents_rain, CAST(sum(d.snow) AS BIGINT) AS incidents_snow,
         CAST(sum(CASE WHEN d.rain = 0 AND d.snow = 0 THEN 1 ELSE 0 END) AS BIGINT) AS incidents_dry
  FROM incident_categories c JOIN daily_weather d ON c.date = d.date
  GROUP BY c.community),
rates AS (
  SELECT c.community, coalesce(days.rain_days, 0) AS rain_days, c.incidents_rain,
         CASE WHEN days.rain_days > 0 THEN c.incidents_rain / days.rain_days END AS per_day_rain,
         coalesce(days.snow_days, 0) AS snow_days, c.incidents_snow,
         CASE WHEN days.snow_days > 0 THEN c.incidents_snow / days.snow_days END AS per_day_snow,
         coalesce(days.dry_days, 0) AS dry_days, c.incidents_dry,
         CASE WHEN days.dry_days > 0 THEN c.incidents_dry / days.dry_days END AS per_day_dry
  FROM counts c, days)
SELECT *, CASE WHEN per_day_dry <> 0 THEN per_day_rain / per_day_dry END AS rain_ratio,
          CASE WHEN per_day_dry <> 0 THEN per_day_snow / per_day_dry END AS snow_ratio
FROM rates
