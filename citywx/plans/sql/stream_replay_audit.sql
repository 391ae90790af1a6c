SELECT CAST(0 AS BIGINT) AS batch_id,
       CAST((SELECT count(*) FROM report_messages) AS BIGINT) AS received,
       CAST((SELECT count(*) FROM report_messages) - (SELECT count(*) FROM distinct_messages) AS BIGINT) AS copies_in_batch,
       CAST(0 AS BIGINT) AS seen_before,
       CAST(count(*) AS BIGINT) AS new_messages,
       CAST(sum(CASE WHEN reason IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS accepted,
       CAST(sum(CASE WHEN reason IS NULL THEN 0 ELSE 1 END) AS BIGINT) AS rejected,
       CAST(1 AS BIGINT) AS attempts
FROM message_classified
