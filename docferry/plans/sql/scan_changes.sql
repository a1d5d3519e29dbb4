-- Upload documents changed in [2021-10-01, 2021-11-01): their latest version in the window.
SELECT * FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY ref_id ORDER BY ts DESC) AS rn FROM upload_docs WHERE ts < TIMESTAMPTZ '2021-11-01 00:00:00+00') WHERE rn = 1) AS s WHERE ts >= TIMESTAMPTZ '2021-10-01 00:00:00+00'
