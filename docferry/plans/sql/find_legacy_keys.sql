-- Distinct raw content identifiers with the case-sensitive 'Qm' prefix in the Content snapshot.
SELECT DISTINCT data_cid AS cid FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY ref_id ORDER BY ts DESC) AS rn FROM content_docs WHERE ts < TIMESTAMPTZ '2021-10-01 00:00:00+00') WHERE rn = 1) AS s WHERE starts_with(data_cid, 'Qm')
