SELECT * FROM (
  SELECT 1 AS row, 'Thefts Weather' AS label, printf('%.2f', mean_temp) AS mean_temp,
         printf('%.2f', clear / count * 100) || '%' AS pct_clear, printf('%.2f', rain / count * 100) || '%' AS pct_rain,
         printf('%.2f', snow / count * 100) || '%' AS pct_snow, printf('%.2f', fog / count * 100) || '%' AS pct_fog
  FROM current_type_weather WHERE primary_type = 'THEFT'
  UNION ALL
  SELECT 2, 'Chicago Average', printf('%.2f', mean_temperature),
         printf('%.2f', clear / count * 100) || '%', printf('%.2f', rain / count * 100) || '%',
         printf('%.2f', snow / count * 100) || '%', printf('%.2f', fog / count * 100) || '%'
  FROM city_baseline)
ORDER BY row
