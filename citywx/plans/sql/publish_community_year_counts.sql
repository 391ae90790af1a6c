SELECT community, year, crime_count AS count FROM community_year
