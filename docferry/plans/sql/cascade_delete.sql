-- Backups (snapshot at 2021-10-01) whose upload is not soft-deleted, null upload ids included.
WITH b AS (SELECT CAST(ref_id AS BIGINT) AS id, TRY_CAST(data_upload_id AS BIGINT) AS upload_id, data_url AS url,
                  TRY_CAST(data_created AS TIMESTAMPTZ) AS inserted_at FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY ref_id ORDER BY ts DESC) AS rn FROM backup_docs WHERE ts < TIMESTAMPTZ '2021-10-01 00:00:00+00') WHERE rn = 1) AS x),
     removed AS (SELECT CAST(ref_id AS BIGINT) AS id FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY ref_id ORDER BY ts DESC) AS rn FROM upload_docs WHERE ts < TIMESTAMPTZ '2021-10-01 00:00:00+00') WHERE rn = 1) AS y WHERE TRY_CAST(data_deleted AS TIMESTAMPTZ) IS NOT NULL)
SELECT b.* FROM b WHERE b.upload_id IS NULL OR b.upload_id NOT IN (SELECT id FROM removed)
