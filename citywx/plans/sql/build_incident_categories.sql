SELECT * FROM incident_categories
