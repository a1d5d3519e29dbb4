-- Documents created in [2021-07-01, 2021-10-01), judged by their latest version before 2021-10-01.
WITH d AS (
  SELECT 'User' AS collection, TRY_CAST(data_created AS TIMESTAMPTZ) AS created FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY ref_id ORDER BY ts DESC) AS rn FROM user_docs WHERE ts < TIMESTAMPTZ '2021-10-01 00:00:00+00') WHERE rn = 1) AS a
  UNION ALL SELECT 'Upload', TRY_CAST(data_created AS TIMESTAMPTZ) FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY ref_id ORDER BY ts DESC) AS rn FROM upload_docs WHERE ts < TIMESTAMPTZ '2021-10-01 00:00:00+00') WHERE rn = 1) AS b
  UNION ALL SELECT 'Content', TRY_CAST(data_created AS TIMESTAMPTZ) FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY ref_id ORDER BY ts DESC) AS rn FROM content_docs WHERE ts < TIMESTAMPTZ '2021-10-01 00:00:00+00') WHERE rn = 1) AS c
  UNION ALL SELECT 'Pin', TRY_CAST(data_created AS TIMESTAMPTZ) FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY ref_id ORDER BY ts DESC) AS rn FROM pin_docs WHERE ts < TIMESTAMPTZ '2021-10-01 00:00:00+00') WHERE rn = 1) AS p
)
SELECT c.collection, count(d.created) AS documents
FROM (VALUES ('User'), ('Upload'), ('Content'), ('Pin')) AS c(collection)
LEFT JOIN d ON d.collection = c.collection
  AND d.created >= TIMESTAMPTZ '2021-07-01 00:00:00+00' AND d.created < TIMESTAMPTZ '2021-10-01 00:00:00+00'
GROUP BY c.collection
