SELECT date_trunc('hour', timezone('UTC', "timestamp")) AS window_start, CAST(count(*) AS BIGINT) AS messages,
       CAST(sum(CASE WHEN reason IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS accepted,
       CAST(sum(CASE WHEN reason IS NULL THEN 0 ELSE 1 END) AS BIGINT) AS rejected
FROM message_classified GROUP BY 1
