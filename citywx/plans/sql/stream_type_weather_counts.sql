SELECT * FROM type_weather_deltas
