WITH absorbed AS (
  SELECT community, year, count(*) FILTER (WHERE "timestamp" < TIMESTAMPTZ '2016-07-01 00:00:00+00') AS early,
         count(*) FILTER (WHERE "timestamp" >= TIMESTAMPTZ '2016-07-01 00:00:00+00') AS late
  FROM decoded_reports GROUP BY community, year)
SELECT c.community, c.year, CAST(c.crime_count - coalesce(a.late, 0) AS BIGINT) AS batch_count,
       CAST(coalesce(a.late, 0) AS BIGINT) AS pending, c.crime_count
FROM current_community_year c
LEFT JOIN absorbed a ON a.community IS NOT DISTINCT FROM c.community AND a.year IS NOT DISTINCT FROM c.year
