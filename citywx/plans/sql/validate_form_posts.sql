WITH checks AS (
  SELECT post_id, crime_type, community,
         (month IS NULL OR month = '' OR day IS NULL OR day = '' OR year IS NULL OR year = '' OR hour IS NULL
          OR hour = '' OR crime_type IS NULL OR crime_type = '' OR community IS NULL OR community = ''
          OR temperature IS NULL OR temperature = '') AS blank,
         (NOT regexp_full_match(trim(month), '[+-]?[0-9]+') OR NOT regexp_full_match(trim(day), '[+-]?[0-9]+')
          OR NOT regexp_full_match(trim(year), '[+-]?[0-9]+') OR NOT regexp_full_match(trim(hour), '[+-]?[0-9]+')
          OR NOT regexp_full_match(trim(temperature), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
          OR (fog IS NOT NULL AND NOT regexp_full_match(trim(fog), '[+-]?[0-9]+'))
          OR (rain IS NOT NULL AND NOT regexp_full_match(trim(rain), '[+-]?[0-9]+'))
          OR (snow IS NOT NULL AND NOT regexp_full_match(trim(snow), '[+-]?[0-9]+'))
          OR (hail IS NOT NULL AND NOT regexp_full_match(trim(hail), '[+-]?[0-9]+'))
          OR (thunder IS NOT NULL AND NOT regexp_full_match(trim(thunder), '[+-]?[0-9]+'))
          OR (tornado IS NOT NULL AND NOT regexp_full_match(trim(tornado), '[+-]?[0-9]+'))) AS bad_number,
         TRY_CAST(trim(month) AS BIGINT) AS m, TRY_CAST(trim(day) AS BIGINT) AS d,
         TRY_CAST(trim(year) AS BIGINT) AS y, TRY_CAST(trim(hour) AS BIGINT) AS h
  FROM form_posts),
judged AS (
  SELECT post_id, CASE
      WHEN blank THEN 'blank'
      WHEN bad_number THEN 'bad_number'
      WHEN m NOT BETWEEN 0 AND 12 OR d NOT BETWEEN 0 AND 31 OR y NOT BETWEEN 2001 AND 2016
           OR h NOT BETWEEN 0 AND 23 THEN 'range'
      WHEN contains(crime_type, ',') OR contains(community, ',') THEN 'comma'
    END AS reject_reason
  FROM checks)
SELECT post_id, reject_reason IS NULL AS accepted, reject_reason FROM judged
