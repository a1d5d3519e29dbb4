-- Versions in [2021-10-01, 2021-11-01) whose update time lies before the window, per collection.
WITH v AS (
  SELECT DISTINCT 'User' AS collection, ref_id, ts, data_updated AS u FROM user_docs
  UNION ALL SELECT DISTINCT 'AuthToken', ref_id, ts, data_updated FROM auth_token_docs
  UNION ALL SELECT DISTINCT 'Content', ref_id, ts, data_updated FROM content_docs
  UNION ALL SELECT DISTINCT 'Pin', ref_id, ts, data_updated FROM pin_docs
  UNION ALL SELECT DISTINCT 'Upload', ref_id, ts, data_updated FROM upload_docs
  UNION ALL SELECT DISTINCT 'PinRequest', ref_id, ts, data_updated FROM pin_request_docs
), late AS (
  SELECT * FROM v WHERE ts >= TIMESTAMPTZ '2021-10-01 00:00:00+00' AND ts < TIMESTAMPTZ '2021-11-01 00:00:00+00' AND TRY_CAST(u AS TIMESTAMPTZ) < TIMESTAMPTZ '2021-10-01 00:00:00+00'
)
SELECT c.collection, count(late.ref_id) AS late_versions, count(DISTINCT late.ref_id) AS late_documents
FROM (VALUES ('User'), ('AuthToken'), ('Content'), ('PinLocation'), ('Pin'), ('Upload'), ('Backup'), ('PinRequest'), ('PinSyncRequest')) AS c(collection)
LEFT JOIN late ON late.collection = c.collection
GROUP BY c.collection
