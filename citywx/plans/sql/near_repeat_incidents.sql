WITH master AS ({upsert_incident_master}),
pairs AS (
  SELECT a.id, a.date, a.primary_type, b.id AS previous_id, CAST(date_diff('day', b.date, a.date) AS INTEGER) AS days_since,
         2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(b.latitude - a.latitude) / 2), 2)
             + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS distance_km,
         b.date AS b_date, b.hour AS b_hour
  FROM master a JOIN master b ON a.primary_type = b.primary_type AND b.date BETWEEN a.date - 14 AND a.date
   AND (b.date < a.date OR b.hour < a.hour OR (b.hour = a.hour AND b.id < a.id)))
SELECT id, date, primary_type, previous_id, days_since, distance_km FROM pairs WHERE distance_km <= 0.4
QUALIFY row_number() OVER (PARTITION BY id ORDER BY b_date DESC, b_hour DESC, previous_id DESC) = 1
