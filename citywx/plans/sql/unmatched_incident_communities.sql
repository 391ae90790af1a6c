SELECT community_code, CAST(count(*) AS BIGINT) AS incidents
FROM incidents i WHERE NOT EXISTS (SELECT 1 FROM communities c WHERE c.code = i.community_code)
GROUP BY community_code
