-- User snapshot at 2021-10-01 flattened to user rows (missing update time: the cutoff).
SELECT CAST(ref_id AS BIGINT) AS id, data_name AS name, data_picture AS picture, data_email AS email,
       data_issuer AS issuer, data_github AS github, data_publicAddress AS public_address,
       TRY_CAST(data_created AS TIMESTAMPTZ) AS inserted_at,
       COALESCE(TRY_CAST(data_updated AS TIMESTAMPTZ), TIMESTAMPTZ '2021-10-01 00:00:00+00') AS updated_at
FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY ref_id ORDER BY ts DESC) AS rn FROM user_docs WHERE ts < TIMESTAMPTZ '2021-10-01 00:00:00+00') WHERE rn = 1) AS s
