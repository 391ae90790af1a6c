SELECT 'community_year' AS view, CAST(count(*) AS BIGINT) AS rows FROM community_year
UNION ALL SELECT 'type_weather', CAST(count(*) AS BIGINT) FROM type_weather
UNION ALL SELECT 'type_year', CAST(count(*) AS BIGINT) FROM type_year
UNION ALL SELECT 'community_year_counts', CAST(count(*) AS BIGINT) FROM community_year
UNION ALL SELECT 'city_baseline', CAST(count(*) AS BIGINT) FROM city_baseline
