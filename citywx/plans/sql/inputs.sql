-- Typed inputs and views over the raw tables, stated for DuckDB independently
-- of the Spark jobs.  Each query file is a final SELECT over these names.
incident_parsed AS (
  SELECT id AS raw_id, occurred_at, primary_type, description, community_area, block, updated_on,
         latitude AS lat_text, longitude AS lon_text,
         CASE WHEN regexp_full_match(id, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
              THEN CAST(trunc(TRY_CAST(id AS DOUBLE)) AS BIGINT) END AS id,
         CASE WHEN regexp_full_match(occurred_at, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2} (AM|PM)')
              THEN try_strptime(occurred_at, '%m/%d/%Y %I:%M:%S %p') END AS ts,
         CASE WHEN regexp_full_match(community_area, '[+-]?[0-9]+') THEN TRY_CAST(community_area AS INTEGER) END AS community_code,
         CASE WHEN regexp_full_match(latitude, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(latitude AS DOUBLE) END AS latitude,
         CASE WHEN regexp_full_match(longitude, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(longitude AS DOUBLE) END AS longitude
  FROM incident_records),
incident_classified AS (
  SELECT *, CASE
      WHEN community_area IS NULL OR community_area = '' OR lat_text IS NULL OR lat_text = ''
           OR lon_text IS NULL OR lon_text = '' THEN 'incomplete'
      WHEN id IS NULL THEN 'bad_id'
      WHEN ts IS NULL THEN 'bad_timestamp'
      WHEN community_code IS NULL OR latitude IS NULL OR longitude IS NULL THEN 'bad_number'
    END AS reason
  FROM incident_parsed),
incidents AS (
  SELECT id, CAST(ts AS DATE) AS date, CAST(hour(ts) AS INTEGER) AS hour, primary_type, description,
         'Chicago' AS city, 'IL' AS state, community_code, latitude, longitude, block, updated_on
  FROM incident_classified WHERE reason IS NULL),
weather_parsed AS (
  SELECT file_name, line_no, line,
         CASE WHEN regexp_full_match(trim(substr(line, 1, 6)), '[+-]?[0-9]+') THEN TRY_CAST(trim(substr(line, 1, 6)) AS INTEGER) END AS station,
         CASE WHEN regexp_full_match(trim(substr(line, 15, 8)), '[0-9]{8}')
              THEN CAST(try_strptime(trim(substr(line, 15, 8)), '%Y%m%d') AS DATE) END AS date,
         CASE WHEN regexp_full_match(trim(substr(line, 25, 6)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(substr(line, 25, 6)) AS DOUBLE) END AS mean_temperature,
         CASE WHEN regexp_full_match(trim(substr(line, 69, 5)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(substr(line, 69, 5)) AS DOUBLE) END AS mean_visibility,
         CASE WHEN regexp_full_match(trim(substr(line, 79, 5)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(substr(line, 79, 5)) AS DOUBLE) END AS mean_wind_speed,
         CASE WHEN substr(line, 133, 1) = '1' THEN 1 ELSE 0 END AS fog,
         CASE WHEN substr(line, 134, 1) = '1' THEN 1 ELSE 0 END AS rain,
         CASE WHEN substr(line, 135, 1) = '1' THEN 1 ELSE 0 END AS snow,
         CASE WHEN substr(line, 136, 1) = '1' THEN 1 ELSE 0 END AS hail,
         CASE WHEN substr(line, 137, 1) = '1' THEN 1 ELSE 0 END AS thunder,
         CASE WHEN substr(line, 138, 1) = '1' THEN 1 ELSE 0 END AS tornado,
         CAST(regexp_extract(file_name, '^([0-9]+)-([0-9]+)-([0-9]+)', 3) AS INTEGER) AS file_year
  FROM weather_lines
  WHERE regexp_matches(file_name, '^[0-9]+-[0-9]+-[0-9]+') AND line_no > 0),
weather_classified AS (
  SELECT *, CASE
      WHEN length(line) < 138 THEN 'short_line'
      WHEN station IS NULL OR date IS NULL OR mean_temperature IS NULL OR mean_visibility IS NULL
           OR mean_wind_speed IS NULL THEN 'bad_value'
      WHEN mean_temperature = 9999.9 OR mean_visibility = 999.9 OR mean_wind_speed = 999.9 THEN 'missing_measure'
    END AS reason
  FROM weather_parsed),
observations AS (
  SELECT station, date, mean_temperature, mean_visibility, mean_wind_speed, fog, rain, snow, hail, thunder,
         tornado, file_year
  FROM weather_classified WHERE reason IS NULL),
stations AS (
  SELECT CASE WHEN regexp_full_match(trim(substr(line, 1, 6)), '[+-]?[0-9]+') THEN TRY_CAST(trim(substr(line, 1, 6)) AS INTEGER) END AS code,
         substr(line, 8, 3) AS name, substr(line, 15, 19) AS long_name
  FROM station_lines
  WHERE length(line) >= 11 AND substr(line, 11, 1) = ' ' AND substr(line, 8, 1) <> ' '),
communities AS (SELECT community, code FROM community_names),
city_pairs AS (
  SELECT o.*, s.long_name,
         CASE WHEN o.fog = 0 AND o.rain = 0 AND o.snow = 0 AND o.hail = 0 AND o.thunder = 0 AND o.tornado = 0
              THEN 1 ELSE 0 END AS clear
  FROM observations o JOIN stations s ON o.station = s.code
  WHERE contains(s.long_name, 'CHICAGO')),
daily_weather AS (
  SELECT date, avg(mean_temperature) AS mean_temperature, avg(mean_visibility) AS mean_visibility,
         avg(mean_wind_speed) AS mean_wind_speed, CAST(max(fog) AS INTEGER) AS fog, CAST(max(rain) AS INTEGER) AS rain,
         CAST(max(snow) AS INTEGER) AS snow, CAST(max(hail) AS INTEGER) AS hail,
         CAST(max(thunder) AS INTEGER) AS thunder, CAST(max(tornado) AS INTEGER) AS tornado,
         CAST(max(clear) AS INTEGER) AS clear
  FROM city_pairs GROUP BY date),
incident_categories AS (
  SELECT i.id, i.date, i.hour, c.community,
         CASE WHEN i.primary_type = 'HOMICIDE' THEN 1 ELSE 0 END AS homicide,
         CASE WHEN i.primary_type = 'ROBBERY' THEN 1 ELSE 0 END AS robbery,
         CASE WHEN i.primary_type = 'BATTERY' THEN 1 ELSE 0 END AS battery,
         CASE WHEN i.primary_type = 'ASSAULT' THEN 1 ELSE 0 END AS assault,
         CASE WHEN i.primary_type = 'BURGLARY' THEN 1 ELSE 0 END AS burglary,
         CASE WHEN i.primary_type = 'THEFT' THEN 1 ELSE 0 END AS theft,
         CASE WHEN i.primary_type = 'NARCOTICS' THEN 1 ELSE 0 END AS narcotics,
         CASE WHEN i.primary_type IN ('HOMICIDE', 'ROBBERY', 'BATTERY', 'ASSAULT', 'BURGLARY', 'THEFT', 'NARCOTICS')
              THEN 0 ELSE 1 END AS other
  FROM incidents i JOIN communities c ON i.community_code = c.code),
incident_weather AS (
  SELECT i.id, i.date, i.hour, i.primary_type, d.mean_temperature, d.fog, d.rain, d.snow, d.hail, d.thunder,
         d.tornado, d.clear
  FROM incidents i JOIN daily_weather d ON i.date = d.date),
community_year AS (
  SELECT community, CAST(year(date) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS crime_count,
         CAST(sum(homicide) AS BIGINT) AS num_homicides, CAST(sum(robbery) AS BIGINT) AS num_robberies,
         CAST(sum(battery) AS BIGINT) AS num_batteries, CAST(sum(assault) AS BIGINT) AS num_assaults,
         CAST(sum(burglary) AS BIGINT) AS num_burglaries, CAST(sum(theft) AS BIGINT) AS num_thefts,
         CAST(sum(narcotics) AS BIGINT) AS num_narcotics, CAST(sum(other) AS BIGINT) AS num_other
  FROM incident_categories GROUP BY community, CAST(year(date) AS INTEGER)),
type_weather AS (
  SELECT primary_type, CAST(count(*) AS BIGINT) AS count, avg(mean_temperature) AS mean_temp,
         CAST(sum(fog) AS BIGINT) AS fog, CAST(sum(rain) AS BIGINT) AS rain, CAST(sum(snow) AS BIGINT) AS snow,
         CAST(sum(hail) AS BIGINT) AS hail, CAST(sum(thunder) AS BIGINT) AS thunder,
         CAST(sum(tornado) AS BIGINT) AS tornado, CAST(sum(clear) AS BIGINT) AS clear
  FROM incident_weather GROUP BY primary_type),
type_year AS (
  SELECT primary_type, CAST(year(date) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS count
  FROM incident_weather GROUP BY primary_type, CAST(year(date) AS INTEGER)),
city_baseline AS (
  SELECT 'Chicago' AS city, avg(mean_temperature) AS mean_temperature, avg(mean_visibility) AS mean_visibility,
         avg(mean_wind_speed) AS mean_wind_speed, CAST(count(*) AS BIGINT) AS count,
         CAST(sum(fog) AS BIGINT) AS fog, CAST(sum(rain) AS BIGINT) AS rain, CAST(sum(snow) AS BIGINT) AS snow,
         CAST(sum(hail) AS BIGINT) AS hail, CAST(sum(thunder) AS BIGINT) AS thunder,
         CAST(sum(tornado) AS BIGINT) AS tornado, CAST(sum(clear) AS BIGINT) AS clear
  FROM daily_weather HAVING count(*) > 0),
distinct_messages AS (
  SELECT "partition", "offset", value, "timestamp" FROM report_messages
  QUALIFY row_number() OVER (PARTITION BY "partition", "offset" ORDER BY value) = 1),
message_fields AS (
  SELECT *, string_split(regexp_replace(value, ',+$', ''), ',') AS f FROM distinct_messages),
message_typed AS (
  SELECT "partition", "offset", value, "timestamp", len(f) AS n,
         CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS month,
         CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS day,
         CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS year,
         CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END AS hour,
         f[5] AS primary_type, f[6] AS community,
         CASE WHEN regexp_full_match(f[7], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(f[7] AS DOUBLE) END AS temperature,
         CASE WHEN regexp_full_match(f[8], '[+-]?[0-9]+') THEN TRY_CAST(f[8] AS INTEGER) END AS fog,
         CASE WHEN regexp_full_match(f[9], '[+-]?[0-9]+') THEN TRY_CAST(f[9] AS INTEGER) END AS rain,
         CASE WHEN regexp_full_match(f[10], '[+-]?[0-9]+') THEN TRY_CAST(f[10] AS INTEGER) END AS snow,
         CASE WHEN regexp_full_match(f[11], '[+-]?[0-9]+') THEN TRY_CAST(f[11] AS INTEGER) END AS hail,
         CASE WHEN regexp_full_match(f[12], '[+-]?[0-9]+') THEN TRY_CAST(f[12] AS INTEGER) END AS thunder,
         CASE WHEN regexp_full_match(f[13], '[+-]?[0-9]+') THEN TRY_CAST(f[13] AS INTEGER) END AS tornado,
         CASE WHEN regexp_full_match(f[14], '[+-]?[0-9]+') THEN TRY_CAST(f[14] AS INTEGER) END AS clear
  FROM message_fields),
message_classified AS (
  SELECT *, CASE
      WHEN n <> 14 THEN 'field_count'
      WHEN primary_type = 'empty' THEN 'empty_type'
      WHEN month IS NULL OR day IS NULL OR year IS NULL OR hour IS NULL OR temperature IS NULL OR fog IS NULL
           OR rain IS NULL OR snow IS NULL OR hail IS NULL OR thunder IS NULL OR tornado IS NULL
           OR clear IS NULL THEN 'bad_number'
    END AS reason
  FROM message_typed),
decoded_reports AS (SELECT * FROM message_classified WHERE reason IS NULL),
community_year_deltas AS (
  SELECT community, year, CAST(count(*) AS BIGINT) AS crime_count,
         CAST(sum(CASE WHEN primary_type = 'HOMICIDE' THEN 1 ELSE 0 END) AS BIGINT) AS num_homicides,
         CAST(sum(CASE WHEN primary_type = 'ROBBERY' THEN 1 ELSE 0 END) AS BIGINT) AS num_robberies,
         CAST(sum(CASE WHEN primary_type = 'BATTERY' THEN 1 ELSE 0 END) AS BIGINT) AS num_batteries,
         CAST(sum(CASE WHEN primary_type = 'ASSAULT' THEN 1 ELSE 0 END) AS BIGINT) AS num_assaults,
         CAST(sum(CASE WHEN primary_type = 'BURGLARY' THEN 1 ELSE 0 END) AS BIGINT) AS num_burglaries,
         CAST(sum(CASE WHEN primary_type = 'THEFT' THEN 1 ELSE 0 END) AS BIGINT) AS num_thefts,
         CAST(sum(CASE WHEN primary_type = 'NARCOTICS' THEN 1 ELSE 0 END) AS BIGINT) AS num_narcotics,
         CAST(sum(CASE WHEN primary_type IN ('HOMICIDE', 'ROBBERY', 'BATTERY', 'ASSAULT', 'BURGLARY', 'THEFT', 'NARCOTICS')
                       THEN 0 ELSE 1 END) AS BIGINT) AS num_other
  FROM decoded_reports GROUP BY community, year),
type_weather_deltas AS (
  SELECT primary_type, CAST(count(*) AS BIGINT) AS count, CAST(sum(fog) AS BIGINT) AS fog,
         CAST(sum(rain) AS BIGINT) AS rain, CAST(sum(snow) AS BIGINT) AS snow, CAST(sum(hail) AS BIGINT) AS hail,
         CAST(sum(thunder) AS BIGINT) AS thunder, CAST(sum(tornado) AS BIGINT) AS tornado,
         CAST(sum(clear) AS BIGINT) AS clear
  FROM decoded_reports GROUP BY primary_type),
current_community_year AS (
  SELECT community, year, CAST(sum(crime_count) AS BIGINT) AS crime_count,
         CAST(sum(num_homicides) AS BIGINT) AS num_homicides, CAST(sum(num_robberies) AS BIGINT) AS num_robberies,
         CAST(sum(num_batteries) AS BIGINT) AS num_batteries, CAST(sum(num_assaults) AS BIGINT) AS num_assaults,
         CAST(sum(num_burglaries) AS BIGINT) AS num_burglaries, CAST(sum(num_thefts) AS BIGINT) AS num_thefts,
         CAST(sum(num_narcotics) AS BIGINT) AS num_narcotics, CAST(sum(num_other) AS BIGINT) AS num_other
  FROM (SELECT * FROM community_year UNION ALL SELECT * FROM community_year_deltas) GROUP BY community, year),
current_type_weather AS (
  SELECT primary_type, CAST(sum(count) AS BIGINT) AS count, max(mean_temp) AS mean_temp,
         CAST(sum(fog) AS BIGINT) AS fog, CAST(sum(rain) AS BIGINT) AS rain, CAST(sum(snow) AS BIGINT) AS snow,
         CAST(sum(hail) AS BIGINT) AS hail, CAST(sum(thunder) AS BIGINT) AS thunder,
         CAST(sum(tornado) AS BIGINT) AS tornado, CAST(sum(clear) AS BIGINT) AS clear
  FROM (SELECT * FROM type_weather
        UNION ALL
        SELECT primary_type, count, CAST(NULL AS DOUBLE) AS mean_temp, fog, rain, snow, hail, thunder, tornado, clear
        FROM type_weather_deltas)
  GROUP BY primary_type),
daily_series AS (
  SELECT d.*, CAST(coalesce(c.incidents, 0) AS BIGINT) AS incidents
  FROM daily_weather d LEFT JOIN (SELECT date, count(*) AS incidents FROM incidents GROUP BY date) c ON c.date = d.date),
report_years AS (SELECT CAST(range AS INTEGER) AS year FROM range(2006, 2017))
