SELECT year, CAST(rank AS INTEGER) AS rank, community, crime_count FROM (
  SELECT year, community, crime_count,
         row_number() OVER (PARTITION BY year ORDER BY crime_count DESC, community COLLATE C ASC) AS rank
  FROM community_year)
WHERE rank <= 10
