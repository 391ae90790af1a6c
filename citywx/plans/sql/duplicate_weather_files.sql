SELECT CAST(regexp_extract(file_name, '^([0-9]+)-([0-9]+)-([0-9]+)', 1) AS INTEGER) AS station,
       CAST(regexp_extract(file_name, '^([0-9]+)-([0-9]+)-([0-9]+)', 3) AS INTEGER) AS file_year,
       CAST(count(DISTINCT file_name) AS BIGINT) AS files,
       CAST(sum(CASE WHEN line_no > 0 THEN 1 ELSE 0 END) AS BIGINT) AS lines
FROM weather_lines WHERE regexp_matches(file_name, '^[0-9]+-[0-9]+-[0-9]+')
GROUP BY 1, 2 HAVING count(DISTINCT file_name) > 1
