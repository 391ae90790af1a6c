SELECT y.year, CAST(coalesce(c.num_thefts, 0) AS BIGINT) AS count
FROM report_years y
LEFT JOIN (SELECT * FROM current_community_year WHERE community = 'NORTH POINT GATE') c ON c.year = y.year
ORDER BY y.year
