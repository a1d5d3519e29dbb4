-- Counters advanced by documents created since their own watermark, as of 2021-11-01.
WITH m AS (
  SELECT k.key, k.collection, COALESCE(s.value, 0) AS value, COALESCE(s.updated, TIMESTAMPTZ '2021-07-01 00:00:00+00') AS updated
  FROM (VALUES ('users_total_v2', 'User'), ('uploads_total_v2', 'Upload'), ('content_total', 'Content'), ('pins_total_v2', 'Pin')) AS k(key, collection)
  LEFT JOIN metric_counters s ON s.key = k.key
), d AS (
  SELECT 'User' AS collection, TRY_CAST(data_created AS TIMESTAMPTZ) AS created FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY ref_id ORDER BY ts DESC) AS rn FROM user_docs WHERE ts < TIMESTAMPTZ '2021-11-01 00:00:00+00') WHERE rn = 1) AS a
  UNION ALL SELECT 'Upload', TRY_CAST(data_created AS TIMESTAMPTZ) FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY ref_id ORDER BY ts DESC) AS rn FROM upload_docs WHERE ts < TIMESTAMPTZ '2021-11-01 00:00:00+00') WHERE rn = 1) AS b
  UNION ALL SELECT 'Content', TRY_CAST(data_created AS TIMESTAMPTZ) FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY ref_id ORDER BY ts DESC) AS rn FROM content_docs WHERE ts < TIMESTAMPTZ '2021-11-01 00:00:00+00') WHERE rn = 1) AS c
  UNION ALL SELECT 'Pin', TRY_CAST(data_created AS TIMESTAMPTZ) FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY ref_id ORDER BY ts DESC) AS rn FROM pin_docs WHERE ts < TIMESTAMPTZ '2021-11-01 00:00:00+00') WHERE rn = 1) AS p
), n AS (
  SELECT m.key, count(d.created) AS added
  FROM m LEFT JOIN d ON d.collection = m.collection AND d.created >= m.updated AND d.created < TIMESTAMPTZ '2021-11-01 00:00:00+00'
  GROUP BY m.key
)
SELECT m.key, m.value + n.added AS value,
       CASE WHEN n.added > 0 THEN TIMESTAMPTZ '2021-11-01 00:00:00+00' ELSE m.updated END AS updated, n.added
FROM m JOIN n ON n.key = m.key
