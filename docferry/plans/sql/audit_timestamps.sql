-- Audit columns of each distinct Upload version; missing update time: 2021-12-01.
SELECT DISTINCT CAST(ref_id AS BIGINT) AS id, ts, TRY_CAST(data_created AS TIMESTAMPTZ) AS inserted_at,
       COALESCE(TRY_CAST(data_updated AS TIMESTAMPTZ), TIMESTAMPTZ '2021-12-01 00:00:00+00') AS updated_at,
       TRY_CAST(data_deleted AS TIMESTAMPTZ) AS deleted_at
FROM upload_docs
