SELECT * FROM city_baseline
