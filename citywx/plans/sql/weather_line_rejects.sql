SELECT file_name, line_no, reason FROM weather_classified WHERE reason IS NOT NULL
