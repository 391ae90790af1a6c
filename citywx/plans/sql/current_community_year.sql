SELECT * FROM current_community_year
