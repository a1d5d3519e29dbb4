-- Present references whose target collection has no document with that id before the cutoff.
WITH r AS (
  SELECT ref_collection, ref_id, 'user' AS field, data_user_collection AS tc, data_user_id AS tid FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY ref_id ORDER BY ts DESC) AS rn FROM auth_token_docs WHERE ts < TIMESTAMPTZ '2021-10-01 00:00:00+00') WHERE rn = 1) AS a
  UNION ALL SELECT ref_collection, ref_id, 'content', data_content_collection, data_content_id FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY ref_id ORDER BY ts DESC) AS rn FROM pin_docs WHERE ts < TIMESTAMPTZ '2021-10-01 00:00:00+00') WHERE rn = 1) AS b
  UNION ALL SELECT ref_collection, ref_id, 'location', data_location_collection, data_location_id FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY ref_id ORDER BY ts DESC) AS rn FROM pin_docs WHERE ts < TIMESTAMPTZ '2021-10-01 00:00:00+00') WHERE rn = 1) AS c
  UNION ALL SELECT ref_collection, ref_id, 'user', data_user_collection, data_user_id FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY ref_id ORDER BY ts DESC) AS rn FROM upload_docs WHERE ts < TIMESTAMPTZ '2021-10-01 00:00:00+00') WHERE rn = 1) AS d
  UNION ALL SELECT ref_collection, ref_id, 'authToken', data_authToken_collection, data_authToken_id FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY ref_id ORDER BY ts DESC) AS rn FROM upload_docs WHERE ts < TIMESTAMPTZ '2021-10-01 00:00:00+00') WHERE rn = 1) AS e
  UNION ALL SELECT ref_collection, ref_id, 'content', data_content_collection, data_content_id FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY ref_id ORDER BY ts DESC) AS rn FROM upload_docs WHERE ts < TIMESTAMPTZ '2021-10-01 00:00:00+00') WHERE rn = 1) AS f
  UNION ALL SELECT ref_collection, ref_id, 'pin', data_pin_collection, data_pin_id FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY ref_id ORDER BY ts DESC) AS rn FROM pin_sync_request_docs WHERE ts < TIMESTAMPTZ '2021-10-01 00:00:00+00') WHERE rn = 1) AS g
  UNION ALL SELECT ref_collection, ref_id, 'upload', data_upload_collection, data_upload_id FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY ref_id ORDER BY ts DESC) AS rn FROM backup_docs WHERE ts < TIMESTAMPTZ '2021-10-01 00:00:00+00') WHERE rn = 1) AS h
), docs AS (
  SELECT DISTINCT ref_collection, ref_id FROM (
    SELECT ref_collection, ref_id, ts FROM user_docs UNION ALL SELECT ref_collection, ref_id, ts FROM auth_token_docs
    UNION ALL SELECT ref_collection, ref_id, ts FROM content_docs UNION ALL SELECT ref_collection, ref_id, ts FROM pin_location_docs
    UNION ALL SELECT ref_collection, ref_id, ts FROM pin_docs UNION ALL SELECT ref_collection, ref_id, ts FROM upload_docs
  ) WHERE ts < TIMESTAMPTZ '2021-10-01 00:00:00+00'
)
SELECT r.ref_collection AS collection, CAST(r.ref_id AS BIGINT) AS id, r.field, r.tc AS target_collection,
       TRY_CAST(r.tid AS BIGINT) AS ref_id
FROM r WHERE r.tid IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM docs WHERE docs.ref_collection = r.tc AND docs.ref_id = r.tid)
