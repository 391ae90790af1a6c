SELECT CAST(row_number() OVER (ORDER BY incidents DESC, block COLLATE C ASC) AS INTEGER) AS rank, block, incidents
FROM (SELECT block, CAST(count(*) AS BIGINT) AS incidents FROM incidents WHERE block IS NOT NULL GROUP BY block)
ORDER BY incidents DESC, block COLLATE C ASC
LIMIT 20
