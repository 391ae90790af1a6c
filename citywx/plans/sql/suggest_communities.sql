WITH sent AS (
  SELECT community, 1 AS posts, 0 AS reports, 0 AS requests FROM form_posts
  UNION ALL SELECT community, 0, 1, 0 FROM decoded_reports
  UNION ALL SELECT community, 0, 0, 1 FROM report_requests WHERE community <> 'empty'),
unknown AS (
  SELECT community, CAST(sum(posts) AS BIGINT) AS posts, CAST(sum(reports) AS BIGINT) AS reports, CAST(sum(requests) AS BIGINT) AS requests
  FROM sent WHERE community <> '' AND community NOT IN (SELECT community FROM communities WHERE community IS NOT NULL) GROUP BY community),
compared AS (
  SELECT u.*, c.community AS suggestion,
         levenshtein(upper(trim(u.community, ' ')), upper(trim(c.community, ' '))) AS distance
  FROM unknown u LEFT JOIN (SELECT DISTINCT community FROM communities WHERE community IS NOT NULL) c ON true)
SELECT community, posts, reports, requests, suggestion, CAST(distance AS INTEGER) AS distance FROM compared
QUALIFY row_number() OVER (PARTITION BY community ORDER BY distance, suggestion) = 1
