SELECT * FROM community_year
