SELECT * FROM incident_weather
