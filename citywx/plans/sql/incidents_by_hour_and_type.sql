SELECT primary_type, hour, CAST(count(*) AS BIGINT) AS incidents FROM incidents GROUP BY primary_type, hour
