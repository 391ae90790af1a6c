WITH ordered AS (
  SELECT *, lag(posted_at) OVER alike AS before FROM form_posts
  WINDOW alike AS (PARTITION BY month, day, year, hour, crime_type, community, temperature, fog, rain, snow, hail, thunder, tornado
                   ORDER BY posted_at, post_id)),
grouped AS (
  SELECT *, count(*) FILTER (WHERE before IS NULL OR posted_at > before + INTERVAL 10 SECOND) OVER (
           PARTITION BY month, day, year, hour, crime_type, community, temperature, fog, rain, snow, hail, thunder, tornado
           ORDER BY posted_at, post_id ROWS UNBOUNDED PRECEDING) AS part
  FROM ordered)
SELECT first(post_id ORDER BY posted_at, post_id) AS first_post_id, CAST(count(*) AS BIGINT) AS posts,
       min(posted_at) AS first_at, max(posted_at) AS last_at
FROM grouped
GROUP BY month, day, year, hour, crime_type, community, temperature, fog, rain, snow, hail, thunder, tornado, part
HAVING count(*) > 1
