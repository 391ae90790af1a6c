WITH numbered AS (
  SELECT w.*, s.long_name FROM weather_classified w JOIN stations s ON w.station = s.code
  WHERE w.reason IS NULL AND contains(s.long_name, 'CHICAGO')),
per_day AS (
  SELECT date, count(*) FILTER (WHERE line_no <= 150) AS previous_pairs, count(*) AS pairs,
         avg(mean_temperature) FILTER (WHERE line_no <= 150) AS previous_temperature
  FROM numbered GROUP BY date)
SELECT p.date, p.previous_pairs, p.pairs, p.previous_temperature, d.* EXCLUDE (date)
FROM per_day p JOIN daily_weather d ON d.date = p.date
