SELECT id, date, hour, primary_type, description, city, state, community_code, latitude, longitude, updated
FROM (
  SELECT *, CASE WHEN regexp_full_match(updated_on, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2} (AM|PM)')
                 THEN try_strptime(updated_on, '%m/%d/%Y %I:%M:%S %p') END AS updated
  FROM incidents)
WHERE updated IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated DESC) = 1
