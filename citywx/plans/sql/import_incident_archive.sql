SELECT id, date, hour, primary_type, description, city, state, community_code, latitude, longitude FROM incidents
