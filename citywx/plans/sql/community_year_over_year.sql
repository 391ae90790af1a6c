SELECT t.community, t.year, t.crime_count, CAST(coalesce(p.crime_count, 0) AS BIGINT) AS previous,
       CAST(t.crime_count - coalesce(p.crime_count, 0) AS BIGINT) AS change,
       CASE WHEN coalesce(p.crime_count, 0) <> 0 THEN (t.crime_count - p.crime_count) / p.crime_count * 100 END AS pct_change
FROM community_year t LEFT JOIN community_year p ON p.community = t.community AND p.year = t.year - 1
