SELECT * FROM community_year WHERE community = 'NORTH POINT GATE' AND year = 2010
