SELECT code, CAST(count(*) AS BIGINT) AS listings, CAST(count(DISTINCT long_name) AS BIGINT) AS names
FROM stations WHERE code IS NOT NULL GROUP BY code HAVING count(*) > 1
