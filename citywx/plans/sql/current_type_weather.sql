SELECT * FROM current_type_weather
