-- Pin and Upload snapshots with the raw identifier of their referenced Content document.
WITH c AS (SELECT ref_id, data_cid FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY ref_id ORDER BY ts DESC) AS rn FROM content_docs WHERE ts < TIMESTAMPTZ '2021-10-01 00:00:00+00') WHERE rn = 1) AS x),
     p AS (SELECT ref_collection, ref_id, data_content_id FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY ref_id ORDER BY ts DESC) AS rn FROM pin_docs WHERE ts < TIMESTAMPTZ '2021-10-01 00:00:00+00') WHERE rn = 1) AS y
           UNION ALL SELECT ref_collection, ref_id, data_content_id FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY ref_id ORDER BY ts DESC) AS rn FROM upload_docs WHERE ts < TIMESTAMPTZ '2021-10-01 00:00:00+00') WHERE rn = 1) AS z)
SELECT p.ref_collection AS collection, CAST(p.ref_id AS BIGINT) AS id, TRY_CAST(p.data_content_id AS BIGINT) AS content_id,
       c.data_cid AS source_cid, c.ref_id IS NOT NULL AS resolved
FROM p LEFT JOIN c ON TRY_CAST(c.ref_id AS BIGINT) = TRY_CAST(p.data_content_id AS BIGINT)
