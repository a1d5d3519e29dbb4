-- One row per distinct version and reference field, with the referenced id and whether it is required.
WITH v AS (
  SELECT DISTINCT ref_collection, ref_id, ts, 'user' AS field, data_user_id AS rid, true AS required FROM auth_token_docs
  UNION ALL SELECT DISTINCT ref_collection, ref_id, ts, 'user', data_user_id, true FROM upload_docs
  UNION ALL SELECT DISTINCT ref_collection, ref_id, ts, 'authToken', data_authToken_id, false FROM upload_docs
  UNION ALL SELECT DISTINCT ref_collection, ref_id, ts, 'location', data_location_id, false FROM pin_docs
  UNION ALL SELECT DISTINCT ref_collection, ref_id, ts, 'pin', data_pin_id, true FROM pin_sync_request_docs
  UNION ALL SELECT DISTINCT ref_collection, ref_id, ts, 'upload', data_upload_id, true FROM backup_docs
)
SELECT ref_collection AS collection, CAST(ref_id AS BIGINT) AS id, ts, field, TRY_CAST(rid AS BIGINT) AS ref_id, required FROM v
