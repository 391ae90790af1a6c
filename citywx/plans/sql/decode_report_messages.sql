SELECT "partition", "offset", month, day, year, hour, primary_type, community, temperature, fog, rain, snow, hail,
       thunder, tornado, clear
FROM decoded_reports
