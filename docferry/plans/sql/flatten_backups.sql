-- Backup snapshot flattened; repeated urls stay.
SELECT CAST(ref_id AS BIGINT) AS id, TRY_CAST(data_upload_id AS BIGINT) AS upload_id, data_url AS url,
       TRY_CAST(data_created AS TIMESTAMPTZ) AS inserted_at
FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY ref_id ORDER BY ts DESC) AS rn FROM backup_docs WHERE ts < TIMESTAMPTZ '2021-10-01 00:00:00+00') WHERE rn = 1) AS s
