SELECT community, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(count(*) AS BIGINT) AS crime_count
FROM incident_categories GROUP BY 1, 2, 3
