SELECT * FROM type_year
