WITH stated AS (
  SELECT r.*, d.* RENAME (fog AS day_fog, rain AS day_rain, snow AS day_snow, hail AS day_hail, thunder AS day_thunder,
                          tornado AS day_tornado, clear AS day_clear)
  FROM decoded_reports r JOIN daily_weather d
    ON d.date = TRY_CAST(printf('%04d-%02d-%02d', r.year, r.month, r.day) AS DATE) AND r.year BETWEEN 1 AND 9999),
flags AS (
  SELECT unnest(['fog', 'rain', 'snow', 'hail', 'thunder', 'tornado', 'clear']) AS condition,
         unnest([fog, rain, snow, hail, thunder, tornado, clear]) = 1 AS said,
         unnest([day_fog, day_rain, day_snow, day_hail, day_thunder, day_tornado, day_clear]) = 1 AS seen
  FROM stated)
SELECT c.condition, count(*) FILTER (said AND seen) AS in_both, count(*) FILTER (said AND NOT seen) AS only_reported,
       count(*) FILTER (NOT said AND seen) AS only_observed, count(*) FILTER (NOT said AND NOT seen) AS neither,
       count(*) FILTER (said = seen) / nullif(count(said), 0) AS agreement
FROM (SELECT unnest(['fog', 'rain', 'snow', 'hail', 'thunder', 'tornado', 'clear']) AS condition) c
LEFT JOIN flags USING (condition) GROUP BY c.condition
