-- The four counters; a missing key is 0 at 2021-07-01.
SELECT k.key, COALESCE(m.value, 0) AS value, COALESCE(m.updated, TIMESTAMPTZ '2021-07-01 00:00:00+00') AS updated
FROM (VALUES ('users_total_v2'), ('uploads_total_v2'), ('content_total'), ('pins_total_v2')) AS k(key)
LEFT JOIN metric_counters m ON m.key = k.key
