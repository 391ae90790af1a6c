SELECT i.id, i.date, i.primary_type, d.date AS weather_date, CAST(date_diff('day', d.date, i.date) AS INTEGER) AS days_old,
       d.mean_temperature, d.fog, d.rain, d.snow, d.hail, d.thunder, d.tornado, d.clear
FROM incidents i ASOF LEFT JOIN daily_weather d ON i.date >= d.date
