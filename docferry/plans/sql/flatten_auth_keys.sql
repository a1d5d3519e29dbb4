-- AuthToken snapshot flattened to auth_key rows.
SELECT CAST(ref_id AS BIGINT) AS id, data_name AS name, data_secret AS secret, TRY_CAST(data_user_id AS BIGINT) AS user_id,
       TRY_CAST(data_created AS TIMESTAMPTZ) AS inserted_at,
       COALESCE(TRY_CAST(data_updated AS TIMESTAMPTZ), TIMESTAMPTZ '2021-10-01 00:00:00+00') AS updated_at,
       TRY_CAST(data_deleted AS TIMESTAMPTZ) AS deleted_at
FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY ref_id ORDER BY ts DESC) AS rn FROM auth_token_docs WHERE ts < TIMESTAMPTZ '2021-10-01 00:00:00+00') WHERE rn = 1) AS s
