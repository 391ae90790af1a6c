WITH named AS (
  SELECT community, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
         CASE WHEN homicide = 1 THEN 'homicide' WHEN robbery = 1 THEN 'robbery' WHEN battery = 1 THEN 'battery'
              WHEN assault = 1 THEN 'assault' WHEN burglary = 1 THEN 'burglary' WHEN theft = 1 THEN 'theft'
              WHEN narcotics = 1 THEN 'narcotics' ELSE 'other' END AS category
  FROM incident_categories)
SELECT community, category, year, month, CAST(count(*) AS BIGINT) AS crime_count
FROM named
GROUP BY CUBE (community, category), GROUPING SETS ((year, month), (year), ())
HAVING count(*) > 0
