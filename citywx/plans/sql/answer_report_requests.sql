WITH classified AS (
  SELECT request_id,
         (community IS NOT NULL AND community <> 'empty') AS has_community,
         (crime_type IS NOT NULL AND crime_type <> 'empty') AS has_type,
         crime_type IN ('HOMICIDE', 'ROBBERY', 'BATTERY', 'ASSAULT', 'BURGLARY', 'THEFT', 'NARCOTICS', 'OTHER') AS form_type,
         crime_type
  FROM report_requests),
kinds AS (
  SELECT request_id, crime_type, CASE
      WHEN has_community AND (NOT has_type OR crime_type = 'all') THEN 'community'
      WHEN has_community AND coalesce(form_type, false) THEN 'community_type'
      WHEN NOT has_community AND coalesce(form_type, false) THEN 'type_weather'
      ELSE 'error' END AS kind
  FROM classified)
SELECT request_id, kind, CAST(CASE
    WHEN kind IN ('community', 'community_type') THEN 11
    WHEN kind = 'type_weather' THEN (SELECT count(*) FROM city_baseline)
         + (SELECT count(*) FROM current_type_weather t WHERE t.primary_type = kinds.crime_type)
    ELSE 0 END AS BIGINT) AS rows
FROM kinds
