-- Every PinLocation document's latest version before the window end; the window start is ignored.
SELECT * FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY ref_id ORDER BY ts DESC) AS rn FROM pin_location_docs WHERE ts < TIMESTAMPTZ '2021-11-01 00:00:00+00') WHERE rn = 1) AS s
