WITH typed AS (
  SELECT post_id, CAST(CAST(trim(month) AS BIGINT) AS VARCHAR) AS m, CAST(CAST(trim(day) AS BIGINT) AS VARCHAR) AS d,
         CAST(CAST(trim(year) AS BIGINT) AS VARCHAR) AS y, CAST(CAST(trim(hour) AS BIGINT) AS VARCHAR) AS h,
         crime_type, community, CAST(CAST(trim(temperature) AS DOUBLE) AS VARCHAR) AS t,
         coalesce(CAST(trim(fog) AS INTEGER), 0) AS fog, coalesce(CAST(trim(rain) AS INTEGER), 0) AS rain,
         coalesce(CAST(trim(snow) AS INTEGER), 0) AS snow, coalesce(CAST(trim(hail) AS INTEGER), 0) AS hail,
         coalesce(CAST(trim(thunder) AS INTEGER), 0) AS thunder, coalesce(CAST(trim(tornado) AS INTEGER), 0) AS tornado
  FROM form_posts WHERE post_id IN (SELECT post_id FROM ({validate_form_posts}) WHERE accepted))
SELECT post_id, concat_ws(',', m, d, y, h, crime_type, community, t, fog, rain, snow, hail, thunder, tornado,
       CASE WHEN 1 IN (fog, rain, snow, hail, thunder, tornado) THEN 0 ELSE 1 END) AS value
FROM typed
