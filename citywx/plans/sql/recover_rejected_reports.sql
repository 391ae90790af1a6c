WITH parts AS (
  SELECT *, array_to_string(f[6:n - 8], ',') AS name, f[n - 7:] AS t
  FROM (SELECT *, len(f) AS n FROM message_fields) WHERE n > 14),
listed AS (
  SELECT translate(trim(community), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key, min(community) AS community
  FROM communities WHERE community IS NOT NULL GROUP BY 1),
named AS (
  SELECT p.*, coalesce(w.community, s.community) AS community
  FROM parts p
  LEFT JOIN listed w ON w.key = translate(trim(name), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
  LEFT JOIN listed s ON s.key = translate(trim(split_part(name, ',', 1)), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))
SELECT "partition", "offset", CAST(f[3] AS INTEGER) AS year, f[5] AS primary_type, community
FROM named
WHERE community IS NOT NULL AND f[5] <> 'empty'
  AND len(list_filter(f[1:4] || t[2:], lambda x: regexp_full_match(x, '[+-]?[0-9]+') AND TRY_CAST(x AS INTEGER) IS NOT NULL)) = 11
  AND regexp_full_match(t[1], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') AND TRY_CAST(t[1] AS DOUBLE) IS NOT NULL
