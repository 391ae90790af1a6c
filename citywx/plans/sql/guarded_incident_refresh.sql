WITH updates AS (
  SELECT *, CASE WHEN regexp_full_match(updated_on, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2} (AM|PM)')
                 THEN try_strptime(updated_on, '%m/%d/%Y %I:%M:%S %p') END AS updated
  FROM incident_classified),
deliveries AS (
  SELECT CAST(year(updated) AS INTEGER) AS delivery_year, count(*) AS total, count(reason) AS rejected,
         100 * count(reason) <= 7 * count(*) AS published
  FROM updates WHERE updated IS NOT NULL GROUP BY 1),
current_incidents AS (
  SELECT d.delivery_year, u.id, arg_max(u.community_code, u.updated) AS community_code
  FROM deliveries d JOIN deliveries p ON p.delivery_year <= d.delivery_year AND p.published
  JOIN updates u ON year(u.updated) = p.delivery_year AND u.reason IS NULL
  GROUP BY d.delivery_year, u.id)
SELECT d.delivery_year, d.total AS rows, d.rejected, d.published, coalesce(v.counted, 0) AS view_total
FROM deliveries d LEFT JOIN (
  SELECT delivery_year, count(*) AS counted FROM current_incidents JOIN communities ON code = community_code GROUP BY delivery_year) v
  ON v.delivery_year = d.delivery_year
