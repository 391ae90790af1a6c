WITH versioned AS (
  SELECT DISTINCT id, date, hour, primary_type, description, city, state, community_code, latitude, longitude,
         try_strptime(updated_on, '%m/%d/%Y %I:%M:%S %p') AS updated
  FROM incidents
  WHERE regexp_full_match(updated_on, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2} (AM|PM)')
    AND try_strptime(updated_on, '%m/%d/%Y %I:%M:%S %p') IS NOT NULL),
reissued AS (
  SELECT id, CAST(count(DISTINCT updated) AS BIGINT) AS versions FROM versioned GROUP BY id
  HAVING count(DISTINCT updated) > 1)
SELECT v.*, r.versions FROM versioned v JOIN reissued r ON r.id = v.id
