SELECT * FROM type_weather
