WITH long AS (
  SELECT c.condition,
         CASE c.condition WHEN 'fog' THEN fog WHEN 'rain' THEN rain WHEN 'snow' THEN snow WHEN 'hail' THEN hail
              WHEN 'thunder' THEN thunder WHEN 'tornado' THEN tornado ELSE clear END AS v,
         incidents
  FROM daily_series, (VALUES ('fog'), ('rain'), ('snow'), ('hail'), ('thunder'), ('tornado'), ('clear')) c(condition)),
sums AS (
  SELECT condition,
         CAST(sum(CASE WHEN v = 1 THEN 1 ELSE 0 END) AS BIGINT) AS days_with,
         CAST(sum(CASE WHEN v = 1 THEN incidents ELSE 0 END) AS BIGINT) AS incidents_with,
         CAST(sum(CASE WHEN v = 1 THEN 0 ELSE 1 END) AS BIGINT) AS days_without,
         CAST(sum(CASE WHEN v = 1 THEN 0 ELSE incidents END) AS BIGINT) AS incidents_without
  FROM long GROUP BY condition),
rates AS (
  SELECT *, CASE WHEN days_with > 0 THEN incidents_with / days_with END AS per_day_with,
            CASE WHEN days_without > 0 THEN incidents_without / days_without END AS per_day_without
  FROM sums)
SELECT condition, days_with, incidents_with, per_day_with, days_without, incidents_without, per_day_without,
       CASE WHEN per_day_without <> 0 THEN per_day_with / per_day_without END AS ratio
FROM rates
