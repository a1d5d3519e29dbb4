-- PinSyncRequest snapshot flattened.
SELECT CAST(ref_id AS BIGINT) AS id, TRY_CAST(data_pin_id AS BIGINT) AS pin_id, TRY_CAST(data_created AS TIMESTAMPTZ) AS inserted_at
FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY ref_id ORDER BY ts DESC) AS rn FROM pin_sync_request_docs WHERE ts < TIMESTAMPTZ '2021-10-01 00:00:00+00') WHERE rn = 1) AS s
