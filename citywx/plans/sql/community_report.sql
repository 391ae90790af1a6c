SELECT y.year,
       CAST(coalesce(c.num_homicides, 0) AS BIGINT) AS num_homicides, CAST(coalesce(c.num_robberies, 0) AS BIGINT) AS num_robberies,
       CAST(coalesce(c.num_batteries, 0) AS BIGINT) AS num_batteries, CAST(coalesce(c.num_assaults, 0) AS BIGINT) AS num_assaults,
       CAST(coalesce(c.num_burglaries, 0) AS BIGINT) AS num_burglaries, CAST(coalesce(c.num_thefts, 0) AS BIGINT) AS num_thefts,
       CAST(coalesce(c.num_narcotics, 0) AS BIGINT) AS num_narcotics, CAST(coalesce(c.num_other, 0) AS BIGINT) AS num_other
FROM report_years y
LEFT JOIN (SELECT * FROM current_community_year WHERE community = 'NORTH POINT GATE') c ON c.year = y.year
ORDER BY y.year
