SELECT t.primary_type, t.year, t.count, CAST(coalesce(p.count, 0) AS BIGINT) AS previous,
       CAST(t.count - coalesce(p.count, 0) AS BIGINT) AS change,
       CASE WHEN coalesce(p.count, 0) <> 0 THEN (t.count - p.count) / p.count * 100 END AS pct_change
FROM type_year t LEFT JOIN type_year p ON p.primary_type = t.primary_type AND p.year = t.year - 1
