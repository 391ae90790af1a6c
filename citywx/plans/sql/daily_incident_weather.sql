SELECT date, incidents, mean_temperature, rain, snow, clear FROM daily_series
