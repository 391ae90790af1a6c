WITH keyed AS (
  SELECT CAST(trunc(TRY_CAST(id AS DOUBLE)) AS BIGINT) AS num_id, *
  FROM incident_records WHERE regexp_full_match(id, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')),
distinct_rows AS (SELECT DISTINCT * FROM keyed)
SELECT k.num_id AS id, CAST(k.rows AS BIGINT) AS rows, CAST(k.versions AS BIGINT) AS versions,
       CAST(k.rows - d.distinct_rows AS BIGINT) AS identical
FROM (SELECT num_id, count(*) AS rows, count(DISTINCT updated_on) AS versions FROM keyed GROUP BY num_id) k
JOIN (SELECT num_id, count(*) AS distinct_rows FROM distinct_rows GROUP BY num_id) d ON d.num_id = k.num_id
WHERE k.rows > 1
