SELECT * FROM community_year_deltas
